"""Per-statement costs and the views that rank, group and filter them."""
