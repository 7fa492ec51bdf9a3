"""Company ids, sector codes and periods as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_only(c: Column | str) -> Column:
    """Keep only the characters 0-9 of an id; never pads, so 13 digits stay 13."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "[^0-9]", "")


def company_key(c: Column | str) -> Column:
    """Normalised company id: its digits, or null when none remain."""
    d = digits_only(c)
    return F.when(F.length(d) > 0, d)


def sector_code(c: Column | str) -> Column:
    """Activity code: its digits left-padded with zeros to 7, null without digits."""
    d = digits_only(c)
    return (F.when(F.length(d) == 0, F.lit(None).cast("string"))
            .when(F.length(d) < 7, F.lpad(d, 7, "0"))
            .otherwise(d))


def valid_period(c: Column | str) -> Column:
    """True for a yyyymm period with a year 2000-2099 and a month 01-12."""
    p = F.col(c) if isinstance(c, str) else c
    return (p.isNotNull() & p.between(200001, 209912)
            & (p % 100).between(1, 12))


def month_index(c: Column | str) -> Column:
    """Months since year 0 of a yyyymm period, so that ranges cross year ends."""
    p = F.col(c) if isinstance(c, str) else c
    return (F.floor(p / 100) * 12 + p % 100 - 1).cast("int")


def period_of(index: int) -> int:
    """yyyymm period of a month index."""
    return (index // 12) * 100 + index % 12 + 1


def index_of(period: int) -> int:
    """Month index of a yyyymm period."""
    return (period // 100) * 12 + period % 100 - 1


def shift_period(period: int, months: int) -> int:
    """The period ``months`` calendar months after ``period`` (negative: before)."""
    return period_of(index_of(period) + months)
