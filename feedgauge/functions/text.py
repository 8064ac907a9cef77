"""Number formatting for messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_two_decimals(number: Column, unit: str = "") -> Column:
    """Format ``number`` with two decimals followed by ``unit``, or return ``unknown`` for null.

    Rounds half to even, as Python does, so messages match the values in an analyst's notebook.
    """
    formatted = F.call_function("format_number", number, F.lit("0.00"))
    return F.coalesce(F.concat(formatted, F.lit(unit)), F.lit("unknown"))
