"""Column expressions: UTC calendar parts, money in exact cents, flags.

Calendar parts are computed from the epoch microseconds of the timestamp, so
they are UTC whatever the session time zone is, and stay inside whole-stage
code generation.

Money: prices carry at most two decimals. Sums are taken over whole cents in
64-bit integers, which is exact and independent of the summation order (and
so of partitioning), and is cheaper than decimal arithmetic. Rounding of
ratios is done in integers too, half up, so a half cent always rounds up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    """Exact floor division of epoch microseconds by a positive unit."""
    step = F.lit(unit)
    return F.call_function("div", micros - F.pmod(micros, step), step)


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar date (floored)."""
    return _floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp; null for a null time."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 in UTC."""
    hours = _floor_div(F.unix_micros(_col(ts)), MICROS_PER_HOUR)
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_day_of_week(ts: str | Column) -> Column:
    """Day of week in UTC: 1 = Sunday ... 7 = Saturday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_day_number(ts) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def is_weekend(ts: str | Column) -> Column:
    """True on UTC Saturdays and Sundays, null for a null time."""
    return utc_day_of_week(ts).isin(1, 7)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch, the time floored to a second."""
    return _floor_div(F.unix_micros(_col(ts)), MICROS_PER_SECOND)


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding the timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def purchase_flag(event_type: str | Column = "event_type") -> Column:
    """1 when the type is exactly 'purchase', else 0 (also for null)."""
    return F.when(_col(event_type) == F.lit("purchase"), F.lit(1)).otherwise(F.lit(0))


def purchase_revenue(
    event_type: str | Column = "event_type", price: str | Column = "price"
) -> Column:
    """Price for a purchase (null price stays null), 0 for any other type."""
    return F.when(_col(event_type) == F.lit("purchase"), _col(price)).otherwise(
        F.lit(0.0)
    )


def price_log(price: str | Column = "price") -> Column:
    """Natural log of price + 1."""
    return F.ln(_col(price) + F.lit(1.0))


def to_cents(amount: str | Column) -> Column:
    """Whole cents of a money amount with at most two decimals; null for NaN and infinities."""
    return F.round(_col(amount) * F.lit(100)).try_cast("bigint")


def cents_to_money(cents: str | Column) -> Column:
    """Double closest to cents / 100 (division is correctly rounded)."""
    return (_col(cents).cast("double") / F.lit(100.0)).cast("double")


def sum_money(amount: str | Column) -> Column:
    """Exact sum of two-decimal amounts, as a double; null when all are null."""
    return cents_to_money(F.sum(to_cents(amount)))


def mean_money(amount: str | Column) -> Column:
    """Mean of two-decimal amounts: exact cent sum over 100 x count, one rounding."""
    return F.sum(to_cents(amount)).cast("double") / (F.count(_col(amount)) * F.lit(100.0))


def round_half_up_ratio(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half away from zero, in integers.

    Null when the denominator is 0 or either side is null.
    """
    n = numerator.cast("bigint")
    d = F.nullif(denominator.cast("bigint"), F.lit(0))
    # (2|n| + |d|) div (2|d|): exact 64-bit integer division.
    q = F.call_function(
        "div", F.lit(2) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d)
    )
    return F.when((n < 0) != (d < 0), -q).otherwise(q)


def mean_money_rounded(sum_cents: Column, count: Column) -> Column:
    """Mean of money amounts given their cent sum, rounded half up to cents."""
    return cents_to_money(round_half_up_ratio(sum_cents, count))


def percent_rounded(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 decimals; null when whole is 0."""
    return cents_to_money(round_half_up_ratio(part.cast("bigint") * F.lit(10_000), whole))


def round_money(amount: str | Column, scale: int = 2) -> Column:
    """Round half up on the decimal value of a double."""
    return F.round(_col(amount), scale)


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is 0 or null."""
    return F.try_divide(_col(a), _col(b))
