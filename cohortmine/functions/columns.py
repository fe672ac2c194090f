"""Column expressions: number parsing, dates, position tags and baskets.

All of them are built-in Spark expressions (no Python UDF), so they run inside
whole-stage code generation or as JVM higher-order functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits, the only text an integer field may hold.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A position tag: an underscore and digits at the very end of a label.
POSITION_TAG = r"_[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Integer written in the text after trimming blanks, else NULL.

    Blank, empty and non-numeric text give NULL instead of failing under ANSI
    mode; there are no range checks, so sentinels such as 99 or 999 stay.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """Decimal number written in the text after trimming blanks, else NULL.

    ``61.0`` is 61.0 and ``999`` stays; ``NA`` and other words are NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Whole months since year zero, ``12 * year + month``; NULL if either is."""
    return F.lit(12) * _col(year) + _col(month)


def fractional_year(year: Column | str, month: Column | str) -> Column:
    """``year + month / 12`` as a double: December 2000 is 2001.0."""
    return _col(year).cast("double") + _col(month).cast("double") / F.lit(12.0)


def strip_position_tag(c: Column | str) -> Column:
    """Remove a trailing ``_<digits>`` tag; labels without one stay whole.

    Only the last tag goes, so ``Small_Intestine_2`` becomes
    ``Small_Intestine``.  Nothing is trimmed or case-folded.
    """
    return F.regexp_replace(_col(c), POSITION_TAG, "")


def tag_positions(items: Column | str, sep: str = "_") -> Column:
    """``[Breast, Lung]`` to ``[Breast_1, Lung_2]``; repeats become distinct."""
    return F.transform(
        _col(items),
        lambda x, i: F.concat(x, F.lit(sep), (i + 1).cast("string")))


def mask_repeats(items: Column | str) -> Column:
    """Keep the first occurrence of each value; later repeats become NULL."""
    arr = _col(items)
    return F.transform(
        arr, lambda x, i: F.when(F.array_position(arr, x) == i + 1, x))


def distinct_basket(items: Column | str) -> Column:
    """Distinct non-NULL items, sorted ascending by code point."""
    return F.sort_array(F.array_distinct(F.array_compact(_col(items))))


def positions_in(items: Column | str, known: Sequence[str]) -> Column:
    """Place of every item in the list ``known``, from 0; -1 for those it lacks."""
    places = F.lit(list(known))
    return F.transform(_col(items), lambda x: F.array_position(places, x).cast("int") - 1)


def file_group(path: Column | str = "source_path") -> Column:
    """Site group of a registry file: its last path component without ``.TXT``."""
    return F.regexp_replace(F.substring_index(_col(path), "/", -1), r"\.TXT$", "")


def release_number(path: Column | str = "source_path") -> Column:
    """Release number from a ``.../release_<R>/...`` path; NULL without one."""
    return F.regexp_extract(_col(path), r"release_([0-9]+)/", 1).try_cast("int")
