"""Column expressions for the lead rules.

Every helper returns a Catalyst expression built from built-in functions, so
it stays inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadframe.settings import DEFAULT_AS_OF


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits(c) -> Column:
    """Only the decimal digits of a text."""
    return F.regexp_replace(col_(c), r"[^0-9]", "")


def normalize_phone(c) -> Column:
    """Last ten digits of a phone; NULL when fewer than ten digits remain."""
    d = digits(c)
    return F.when(F.length(d) >= 10, F.substring(d, -10, 10))


def normalize_zip(c) -> Column:
    """First five digits of a zip; NULL when fewer than five digits remain."""
    d = digits(c)
    return F.when(F.length(d) >= 5, F.substring(d, 1, 5))


def is_blank(c) -> Column:
    """True for NULL or the empty text."""
    c = col_(c)
    return c.isNull() | (c == "")


def round_half_up(c, scale: int) -> Column:
    """Round a number half up at ``scale`` decimals, as a DOUBLE."""
    return F.round(col_(c).cast("double"), scale)


def ratio(num, den, scale: int | None = 4, factor: float = 1.0) -> Column:
    """``factor * num / den`` rounded half up; NULL when the divisor is 0 or NULL."""
    den = col_(den)
    value = F.lit(factor) * col_(num).cast("double") / den.cast("double")
    if scale is not None:
        value = round_half_up(value, scale)
    return F.when(den > 0, value)


def ratio_or_zero(num, den, scale: int = 1, factor: float = 100.0) -> Column:
    """Percent-style ratio that is 0 (not NULL) when the divisor is 0."""
    return F.coalesce(ratio(num, den, scale, factor), F.lit(0.0))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as BIGINT (0 for an empty group)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def mean_amount(c) -> Column:
    """Mean of a DECIMAL column as DOUBLE: exact decimal sum, one division."""
    c = col_(c)
    return F.sum(c).cast("double") / F.count(c)


def as_of_ts(as_of: str | None = None) -> Column:
    """The report clock as a TIMESTAMP literal (UTC session)."""
    return F.to_timestamp(F.lit(as_of or DEFAULT_AS_OF))


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` with microsecond precision."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(1_000_000.0)


def days_before(as_of: str | None, days: int) -> Column:
    """``as_of`` minus a number of days."""
    return as_of_ts(as_of) - F.make_dt_interval(F.lit(days))


def mask_phone(c) -> Column:
    """Last four characters of a phone."""
    return F.expr(f"right({c}, 4)") if isinstance(c, str) else F.substring(c, -4, 4)


def add_country_code(c) -> Column:
    """Prefix '1' unless the number already starts with '1'."""
    c = col_(c)
    return F.when(c.startswith("1"), c).otherwise(F.concat(F.lit("1"), c))


def is_rtb_id(c) -> Column:
    """A route id: exactly 32 hexadecimal characters in either case."""
    return F.coalesce(col_(c).rlike(r"^[0-9a-fA-F]{32}$"), F.lit(False))


def is_uuid(c) -> Column:
    """A canonical 8-4-4-4-12 hexadecimal UUID."""
    return F.coalesce(
        col_(c).rlike(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"),
        F.lit(False),
    )


def list_id_int(c, default: int) -> Column:
    """A list id text as INT, ``default`` when NULL or not numeric."""
    return F.coalesce(F.expr(f"try_cast({c} as int)") if isinstance(c, str) else c.try_cast("int"), F.lit(default))


def weekday_sun1(c) -> Column:
    """Weekday with 1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(col_(c))
