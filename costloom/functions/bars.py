"""Inline HTML bars for dashboard table cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    replace,
    try_divide,
)

# Fill colours and the bar's HTML template. The placeholders are width, colour and label.
COST_COLOUR = "#FF3621"
UNITS_COLOUR = "#2166CB"
_BAR_HTML_TEMPLATE = (
    '<div style="position:relative;height:20px;border-radius:4px;overflow:hidden;">'
    '<div style="position:absolute;width:{}%;height:100%;background:{};border-radius:4px;"></div>'
    '<span style="position:absolute;width:100%;text-align:center;line-height:20px;'
    'font-weight:bold;color:#1B2733;">{}</span></div>'
)
NO_BAR = "--"


def data_bar(value_col: str, colour: str) -> Column:
    """Render a bar scaled from ``min_<value_col>`` to ``max_<value_col>``, or "--" if equal."""
    low = col(f"min_{value_col}")
    high = col(f"max_{value_col}")
    fraction = try_divide(col(value_col) - low, high - low)
    width = F.round(fraction * 100, 2).cast("string")
    label = replace(format_number(value_col, 2), lit("-0.00"), lit("0.00"))
    prefix, after_width, after_colour, suffix = (
        lit(text) for text in _BAR_HTML_TEMPLATE.split("{}")
    )
    bar = concat(prefix, width, after_width, lit(colour), after_colour, label, suffix)
    return coalesce(bar, lit(NO_BAR))
