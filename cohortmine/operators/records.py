"""Record-level operators: lookup decoding, validation, de-duplication, merge.

None of these collects anything per entity.  The lookup join leaves the
strategy to Spark: the lookup is a small dimension whose size Spark knows from
its files, so it is broadcast only when under
``spark.sql.autoBroadcastJoinThreshold`` and shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.sources.registry import RECORD_LAYOUT

# Characters that a line needs to hold every field.
FULL_RECORD_LENGTH = 234


def decode_lookup(events: DataFrame, lookup: DataFrame, code: str = "code",
                  label: str = "description", out: str = "category") -> DataFrame:
    """Inner join replacing ``code`` by its label.

    Unknown and NULL codes vanish; a code listed twice, or a repeated lookup
    row, yields one event per lookup row.  Lookup rows with a NULL label are
    treated as unknown codes.
    """
    labels = (lookup.filter(F.col(label).isNotNull())
              .select(F.col(code).alias("__code"), F.col(label).alias(out)))
    joined = events.join(labels, events[code] == labels["__code"], "inner")
    return joined.drop(code, "__code")


def unmatched_codes(events: DataFrame, lookup: DataFrame, code: str = "code",
                    label: str = "description", key: str = "entity_id") -> DataFrame:
    """Events lost at the lookup, by code: lines and distinct entities.

    A row is unmatched when its code is NULL or no lookup row with that code
    has a label.  NULL codes form one group.  The distinct count is planned by
    Spark as two aggregation levels, so a hot entity is pre-aggregated before
    the shuffle.
    """
    known = lookup.filter(F.col(label).isNotNull()).select(F.col(code).alias("__code")).distinct()
    lost = events.join(known, events[code] == known["__code"], "left_anti")
    return (lost.groupBy(code)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct(key).alias("entities")))


def check_lines(lines: DataFrame, lookup: DataFrame, value: str = "value") -> DataFrame:
    """Every line with ``reasons``, the checks that it fails; empty for a clean line.

    Checks are independent: ``short`` (under 234 characters), ``blank_id``,
    ``bad_id`` (not 8 digits and not blank), ``bad_number`` (a numeric field
    holds anything but digits, including one cut off by the line's end),
    ``bad_status`` (not 1-6) and ``unknown_code`` (three digits that match no
    lookup row).  The lookup codes are joined, not collected.
    """
    layout = dict((name, (start, length)) for name, start, length in RECORD_LAYOUT)

    def field(name: str):
        start, length = layout[name]
        return F.substring(F.col(value), start, length)

    def all_digits(name: str):
        start, length = layout[name]
        return field(name).rlike(f"^[0-9]{{{length}}}$")

    key = field("entity_id")
    numeric = ["measure", "seq", "month", "year", "code"]
    code_text = field("code")
    codes = lookup.select(F.col("code").alias("__lookup_code")).distinct()
    checked = (lines
               .withColumn("__code", F.when(code_text.rlike("^[0-9]{3}$"), code_text.cast("int")))
               .join(codes, F.col("__code") == F.col("__lookup_code"), "left"))
    reasons = F.array(
        F.when(F.length(value) < FULL_RECORD_LENGTH, F.lit("short")),
        F.when(key == F.lit(" " * 8), F.lit("blank_id")),
        F.when(~key.rlike("^[0-9]{8}$") & (key != F.lit(" " * 8)), F.lit("bad_id")),
        F.when(reduce(lambda a, b: a | b, [~all_digits(n) for n in numeric]),
               F.lit("bad_number")),
        F.when(~field("status").isin("1", "2", "3", "4", "5", "6"), F.lit("bad_status")),
        F.when(F.col("__code").isNotNull() & F.col("__lookup_code").isNull(),
               F.lit("unknown_code")),
    )
    return checked.select(*lines.columns, F.array_compact(reasons).alias("reasons"))


def dedupe_lines(lines: DataFrame, value: str = "value",
                 order: Sequence[str] = ("received_at", "source_path", "line_number")) -> DataFrame:
    """One row per distinct line text: its first received copy and ``copies``.

    The first copy is the minimum of a struct led by the arrival order, a
    bounded aggregate, so a line repeated millions of times is reduced map-side
    and never gathered in one task.
    """
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("__first")
    agg = lines.groupBy(value).agg(first, F.count(F.lit(1)).alias("copies"))
    kept = [c for c in lines.columns if c != value and c in order]
    return agg.select(value, *[F.col(f"__first.{c}").alias(c) for c in kept], "copies")


def merge_latest(current: DataFrame, delivery: DataFrame,
                 keys: Sequence[str] = ("entity_id", "seq"),
                 order: Sequence[str] = ("received_at", "source_path", "line_number"),
                 blank_key: str = " " * 8) -> DataFrame:
    """Upsert ``delivery`` into ``current``: per key the latest row survives.

    Rows whose ``entity_id`` is blank or whose ``seq`` is NULL have no such key.
    They never replace each other: each is identified by its file and line number
    (without a line number, by everything but its arrival time) and kept once,
    however often it is delivered.  The result does not depend on how rows are
    split into deliveries, nor on the order or repetition of those.

    One grouping serves both kinds; blank ids spread over their files and lines.
    """
    cols = current.columns
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    if "entity_id" in keys:
        keyed = keyed & (F.col("entity_id") != F.lit(blank_key))
    numbered = F.col("line_number").isNotNull()
    content = F.struct(*[c for c in cols if c != "received_at"])
    identity = [F.when(keyed, F.col(k)).alias(f"__{k}") for k in keys] + [
        F.when(~keyed & numbered, F.struct("source_path", "line_number")).alias("__line"),
        F.when(~keyed & ~numbered, content).alias("__content")]
    return (current.unionByName(delivery.select(*cols)).groupBy(*identity)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__row"))
            .select("__row.*"))
