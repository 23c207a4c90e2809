"""Status values and time arithmetic shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parcel status values as the shipping system writes them.  Matching is exact:
# case and trailing spaces make a different value.
DELIVERED = "Delivered"
IN_TRANSIT = "In-Transit"
DELAYED = "Delayed"
STATUSES = [DELIVERED, IN_TRANSIT, DELAYED]

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional hours, exact to the microsecond."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_HOUR))


def week_start(ts: str | Column) -> Column:
    """Date of the Monday (UTC) that starts the ISO week of ``ts``."""
    return F.to_date(F.date_trunc("week", col(ts)))


def round_money(c: str | Column, scale: int = 2) -> Column:
    """Round an amount to ``scale`` decimals, half up, on its decimal value.

    The amount is rounded as a decimal, so 2.675 becomes 2.68 although the
    nearest double lies just below it; the result is a double again.
    """
    return F.round(col(c).cast("decimal(38,10)"), scale).cast("double")


def row_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row, ``hash_a`` and ``hash_b``; rows are taken as
    equal if both agree.  Spark's hashes skip nulls, so which columns are null
    is hashed as well."""
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))
    return [F.xxhash64(F.lit(salt), nulls, *columns).alias(name) for salt, name in ((1, "hash_a"), (2, "hash_b"))]
