"""Parsing of landed text: dates, decimal numbers and prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with a point: optional sign, digits, optional fraction.
POINT_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# The same with an optional exponent, as accepted for percent values.
POINT_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_feed_date(col: Column) -> Column:
    """Parse d/M/yyyy (one or two digits for day and month) or yyyy-MM-dd.

    Null when neither form parses.
    """
    return F.coalesce(F.try_to_date(col, "d/M/yyyy"), F.try_to_date(col, "yyyy-MM-dd"))


def parse_percent(col: Column) -> Column:
    """A number with a decimal comma or point as a double; null otherwise."""
    text = F.translate(col, ",", ".")
    return F.when(text.rlike(POINT_NUMBER), text.try_cast("double"))


def parse_point_decimal(col: Column, scale: int = 2) -> Column:
    """A point-decimal string as a decimal rounded half-up to ``scale`` places."""
    return F.when(col.rlike(POINT_DECIMAL),
                  F.round(F.trim(col).try_cast("decimal(38,10)"), scale)
                  ).cast(f"decimal(18,{scale})")
