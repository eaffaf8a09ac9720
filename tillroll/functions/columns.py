"""Column expressions shared by the queries.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A sum of DECIMAL(18,2) values, as Spark types it.
SUM_MONEY = T.DecimalType(28, 2)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(c) -> Column:
    """Trimmed of surrounding white space and lower-cased; null stays null."""
    return F.lower(F.trim(col(c)))


def normalized_unicode(c) -> Column:
    """Like :func:`normalized`, trimming every Unicode white-space character."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))


def month_key(c) -> Column:
    """Calendar month ``yyyy-MM`` of a zone-less timestamp or a date."""
    return F.date_format(col(c), "yyyy-MM")


def full_name(first, last) -> Column:
    """``first || ' ' || last``; null when either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def flatten_address(c) -> Column:
    """Replace each line feed with ', ' and change nothing else."""
    return F.replace(col(c), F.lit("\n"), F.lit(", "))


def line_total(unit_price, quantity) -> Column:
    """Unit price times quantity, rounded to cents, with no tax or discount."""
    return F.round(col(unit_price) * col(quantity), 2)


def round_money(c, scale: int = 2, precision: int = 38) -> Column:
    """Round a decimal half away from zero and fix its type."""
    return F.round(col(c), scale).cast(T.DecimalType(precision, scale))


def average_money(total, count) -> Column:
    """``total / count`` to 2 places, halves away from zero; null for 0 or null."""
    return round_money(F.try_divide(col(total), col(count).cast(T.DecimalType(20, 0))))


def minutes_between(start, end) -> Column:
    """Fractional minutes from ``start`` to ``end``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(60_000_000.0)


def hours_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3_600_000_000.0)
