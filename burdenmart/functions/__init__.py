"""Column functions: blank-safe casts, code decoders, bands and the diagnosis rules."""

from burdenmart.functions.columns import (
    age_band,
    attributable_fraction,
    band,
    blank_to_null,
    cast_blank_safe,
    classify_diagnosis,
    decode,
    decode_race,
    decode_sex,
    is_blank,
    is_digits,
    month_name,
    month_quarter,
    override_by_prefix,
    place_name,
    place_state,
    starts_with_any,
    truncate_code,
)
