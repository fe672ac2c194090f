"""Column expressions used inside the table operators."""

from cohortmine.functions.columns import (
    distinct_basket,
    file_group,
    fractional_year,
    mask_repeats,
    month_index,
    parse_decimal,
    parse_int,
    release_number,
    strip_position_tag,
    tag_positions,
)

__all__ = [
    "distinct_basket",
    "file_group",
    "fractional_year",
    "mask_repeats",
    "month_index",
    "parse_decimal",
    "parse_int",
    "release_number",
    "strip_position_tag",
    "tag_positions",
]
