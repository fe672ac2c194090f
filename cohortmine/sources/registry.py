"""Registry text lines: reading and fixed-width decoding.

A registry record is one text line.  Fields sit at fixed 1-based character
positions; ``RECORD_LAYOUT`` lists them.  Decoding is one projection of
``substring`` calls, so it fuses with the scan in a single code-generated
stage and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.functions.columns import parse_int

# Registry record layout: (field, 1-based start, length).
RECORD_LAYOUT: tuple[tuple[str, int, int], ...] = (
    ("entity_id", 1, 8),     # patient id, 8 digits; 8 blanks when lost
    ("segment", 24, 1),      # sex
    ("measure", 25, 3),      # age at diagnosis
    ("seq", 35, 2),          # sequence number of the tumour
    ("month", 37, 2),        # month of diagnosis
    ("year", 39, 4),         # year of diagnosis
    ("status", 224, 1),      # behaviour code
    ("code", 230, 3),        # primary-site code
    ("attribute", 234, 1),   # race code
)

# Fields that hold integers once decoded.
NUMERIC_FIELDS: tuple[str, ...] = ("measure", "seq", "month", "year", "code")

# Behaviour codes of malignant tumours.
MALIGNANT_STATUSES: tuple[str, ...] = ("3", "4", "6")

# Length of a full patient key.
KEY_LENGTH = 8

# Columns carried from a line to its decoded record.
LINE_COLUMNS: tuple[str, ...] = ("source_path", "line_number")


def read_registry_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """All lines of the given text files as one bag, repeats kept.

    One multi-path scan replaces a union of per-file reads; ``source_path`` is
    the file each line came from.  Text files carry no line numbers, so
    ``line_number`` is NULL here; tables that recorded it keep it.  The time a file
    was last written stands for the arrival of its lines.  Hadoop's
    line reader drops a UTF-8 byte-order mark at the very start of a file, so
    that first line decodes at its true positions.
    """
    if isinstance(paths, str):
        paths = [paths]
    return (spark.read.text(list(paths))
            .select("value",
                    F.col("_metadata.file_path").alias("source_path"),
                    F.lit(None).cast("bigint").alias("line_number"),
                    F.col("_metadata.file_modification_time").alias("received_at")))


def drop_byte_order_marks(lines: DataFrame, value: str = "value") -> DataFrame:
    """Remove byte-order marks that open a line, which would shift its positions."""
    return lines.withColumn(value, F.regexp_replace(value, "^\ufeff+", ""))


def decode_fixed_width(lines: DataFrame,
                       layout: Sequence[tuple[str, int, int]] = RECORD_LAYOUT,
                       value: str = "value",
                       keep: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Slice each line into named fields, untrimmed, and drop the raw line.

    Positions count characters as stored, so a leading byte-order mark shifts
    a line by one.  Past the end of a short line a field is cut short or
    empty, never NULL.
    """
    fields = [F.substring(F.col(value), start, length).alias(name)
              for name, start, length in layout]
    return lines.select(*fields, *[c for c in keep if c in lines.columns])


def filter_key_length(records: DataFrame, key: str = "entity_id",
                      n: int = KEY_LENGTH) -> DataFrame:
    """Keep records whose key has exactly ``n`` characters.

    After decoding this rejects only lines shorter than the key; a key of
    blanks passes and is an ordinary entity downstream.
    """
    return records.filter(F.length(key) == n)


def filter_status(records: DataFrame, col: str = "status",
                  statuses: Sequence[str] = MALIGNANT_STATUSES) -> DataFrame:
    """Keep records whose status is exactly one of ``statuses`` (as text)."""
    return records.filter(F.col(col).isin([str(s) for s in statuses]))


def cast_record_fields(records: DataFrame,
                       fields: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Type integer fields; blank or unparseable text becomes NULL."""
    return records.withColumns({f: parse_int(f) for f in fields})


def lines_to_events(lines: DataFrame,
                    layout: Sequence[tuple[str, int, int]] = RECORD_LAYOUT,
                    key_length: int = KEY_LENGTH,
                    keep: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Decode, keep full-length keys and type the numeric fields.

    The key test runs on the raw line (a line of at least ``key_length``
    characters has a full key), so Spark filters before slicing.
    """
    kept = lines.filter(F.length("value") >= key_length)
    return cast_record_fields(decode_fixed_width(kept, layout, keep=keep))
