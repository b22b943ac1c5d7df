"""Platform-wide spend reports by day, SKU and workspace, including the impact of pricing."""
