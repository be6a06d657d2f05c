"""Display formatting, percentages and sink coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_amount(x: Column | str, prefix: str = "Q") -> Column:
    """Whole-number amount with thousands separators and a currency prefix.

    Halves round to even (1234.5 -> Q1,234; 1235.5 -> Q1,236), as the display
    layer always did; ``format_number`` rounds that way.
    """
    return F.concat(F.lit(prefix), F.format_number(_col(x), 0))


def share_pct(part: Column | str, total: Column | str) -> Column:
    """100 x part / total as a double; NULL when the total is zero."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(total).cast("double"))


def with_default(x: Column | str, value, data_type: str) -> Column:
    """Fill a missing value, then cast, as the snapshot sink stores it."""
    return F.coalesce(_col(x), F.lit(value)).cast(data_type)
