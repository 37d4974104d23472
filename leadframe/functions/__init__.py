"""Column-level helpers: normalisation, rounding, ratios, masks and JSON fields."""

from leadframe.functions.columns import (
    add_country_code,
    as_of_ts,
    count_if,
    days_before,
    digits,
    is_blank,
    is_rtb_id,
    is_uuid,
    mask_phone,
    mean_amount,
    normalize_phone,
    normalize_zip,
    ratio,
    ratio_or_zero,
    round_half_up,
    seconds_between,
)

__all__ = [
    "add_country_code", "as_of_ts", "count_if", "days_before", "digits", "is_blank", "is_rtb_id",
    "is_uuid", "mask_phone", "mean_amount", "normalize_phone", "normalize_zip", "ratio",
    "ratio_or_zero", "round_half_up", "seconds_between",
]
