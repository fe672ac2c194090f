"""Mix documents of several sources to target weights.

The mix is a row of slots of equally many words.  Slot i takes the i-th point of a
golden-ratio sequence, which fills the unit interval more evenly than chance; the
source whose share of the weights covers that point gets the slot.  Each source's
documents are shuffled, laid end to end and cut into blocks of one slot; its n-th
slot holds its n-th block.  Any stretch of the mix thus has every source close to
its weight.  All steps are Spark functions and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmine.llm.running_totals import hash_key, running_total
from cohortmine.session import cut_lineage

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
# No source is taken more often than this.
MOST_PASSES = 3
# Slots per document, on average; more slots follow the targets more closely.
SLOTS_PER_DOCUMENT = 16
WORD = r"[^\x20\x09-\x0D]+"

# Neighbouring Fibonacci numbers: multiples of their ratio, modulo 1, are the
# golden-ratio points in exact whole-number arithmetic.
FIBONACCI = (1836311903, 2971215073)
# Points are matched to sources through as many cells of the unit interval.
CELLS = 4096
# Slots are ranked in runs of this many.
RUN_SLOTS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """Words to take from each source of ``sizes (source, source_size)``.

    Sources share the sum of all sizes by weight.  One that would be taken more than
    ``most_passes`` times stops there, and the others share the excess by weight
    until none is above.  Adds ``number`` (place by name, null last) and ``target``.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "number")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("number", F.row_number().over(every))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           ((F.col("number") - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", most_passes * F.col("source_size"))
        .withColumn("room", F.col("most") / F.col("weight"))
        # Words per unit of weight if exactly the sources before this one are full.
        .withColumn("rate", (F.sum("source_size").over(everything)
                             - F.coalesce(F.sum("most").over(before), F.lit(0)))
                    / (F.sum("weight").over(everything)
                       - F.coalesce(F.sum("weight").over(before), F.lit(0))))
        .withColumn("final_rate", F.min(F.when(
            F.col("room") > F.col("rate"), F.struct("room", "number", "rate"))).over(everything))
        .withColumn("target", F.coalesce(F.least(
            F.col("most").cast("double"), F.col("weight") * F.col("final_rate.rate")), F.lit(0.0)))
        .select("number", "source", "source_size", "target"))


def slot_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The source of each slot: (number, slot, turn), ``turn`` counting a source's slots from 0."""
    step, size = FIBONACCI
    upto = Window.orderBy("number")
    everything = Window.partitionBy()
    shares = (targets.filter("target > 0")
              .withColumn("high", F.sum("target").over(upto) / F.sum("target").over(everything))
              .withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0.0)))
              .withColumn("high", F.when(F.lead("high").over(upto).isNull(), F.lit(2.0))
                          .otherwise(F.col("high")))
              .select("number", "low", "high", F.explode(F.sequence(
                  F.floor(F.col("low") * CELLS),
                  F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS)))).alias("cell")))
    point = (F.col("slot") % size * step % size) / F.lit(float(size))
    chosen = (targets.sparkSession.range(slots).select(F.col("id").alias("slot"))
              .withColumn("point", point).withColumn("cell", F.floor(F.col("point") * CELLS))
              .join(shares, "cell").filter("point >= low AND point < high")
              .select("number", "slot", F.floor(F.col("slot") / RUN_SLOTS).alias("run")))
    earlier = Window.partitionBy("number").orderBy("run").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = (chosen.groupBy("number", "run").agg(F.count("*").alias("n"))
            .select("number", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("done")))
    inside = Window.partitionBy("number", "run").orderBy("slot")
    return chosen.join(runs, ["number", "run"]).select(
        "number", "slot", (F.col("done") + F.row_number().over(inside) - 1).alias("turn"))


def schedule_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                 most_passes: int = MOST_PASSES) -> tuple[DataFrame, DataFrame]:
    """The mix itself: which words of which documents each slot holds.

    ``docs`` has doc_id, text and source; other columns are ignored.  Returns two tables.
    The schedule has one row per slot and document in it: slot, source, doc_id, row, first
    (the document's word that comes first, from 0) and words.  A document that is taken
    again appears in later slots.  In order of ``slot``, any long stretch has each source
    close to its share of the targets.  The other table has one row per document: row,
    doc_id, size (words), source, source_size and target (words to take from its source).

    Null, empty and blank texts have size 0 and no slot; a null source is a source of its
    own.  Repeated rows are documents of their own, told apart by ``row``.  The mix depends
    on the data only, not on how rows are dealt over tasks.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = cut_lineage(docs.select("doc_id", "source", size.alias("size")), "sizes")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.count("*").alias("documents"))
    sizes = cut_lineage(sizes, "sources")
    total, count = sizes.agg(F.sum("source_size"), F.sum("documents")).first()
    block = max(1, (total or 0) // (SLOTS_PER_DOCUMENT * (count or 1)))
    targets = cut_lineage(source_targets(sizes.drop("documents"), weights, most_passes), "targets")
    schedule = cut_lineage(slot_schedule(targets, -(-(total or 0) // block)), "schedule")

    turns = schedule.groupBy("number").agg(F.count("*").alias("turns"))
    quotas = cut_lineage(targets.join(turns, "number", "left").withColumn("quota", F.least(
        F.coalesce("turns", F.lit(0)) * block, most_passes * F.col("source_size"))), "quotas")
    docs = docs.withColumn("row", F.monotonically_increasing_id()).withColumnRenamed("source", "of")
    docs = docs.join(quotas, docs["of"].eqNullSafe(quotas["source"])).select(
        "row", "number", "doc_id", "size", "source", "source_size", "target", "quota",
        hash_key("doc_id").alias("order"))
    docs = cut_lineage(running_total(docs, ["number"], "order", "size", "start", ["doc_id", "size"]),
                       "documents")

    # A source's documents lie end to end, pass after pass, until its quota is full.
    passes = docs.filter("size > 0").select("*", F.explode(F.sequence(
        F.lit(0), F.lit(most_passes - 1))).alias("pass"))
    low = F.col("pass") * F.col("source_size") + F.col("start")
    passes = passes.withColumn("low", low).withColumn(
        "high", F.least(F.col("low") + F.col("size"), "quota")).filter("low < high")
    last = F.floor((F.col("high") - 1) / block)
    parts = passes.withColumn("turn", F.explode(F.sequence(F.floor(F.col("low") / block), last)))
    begin = F.greatest("low", F.col("turn") * block)
    parts = parts.select("number", "turn", "source", "doc_id", "row",
                         (begin - F.col("low")).alias("first"),
                         (F.least("high", (F.col("turn") + 1) * block) - begin).alias("words"))
    mix = parts.join(schedule, ["number", "turn"]).select(
        "slot", "source", "doc_id", "row", "first", "words")
    return mix, docs.select("row", "doc_id", "size", "source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                most_passes: int = MOST_PASSES) -> DataFrame:
    """How many words of each document the mix takes, and where it first appears.

    Sums the schedule of ``schedule_mix`` up per document: doc_id, size, source_size,
    target, taken (words taken, repeats counted) and first_slot (null for a document left
    out).
    """
    mix, docs = schedule_mix(docs, weights, most_passes)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return docs.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def apply_mix(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each as often as its taken words make up whole texts.

    Null, empty and blank texts are left out.  Rows without an id are told apart by
    text and source.
    """
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.xxhash64("text", "source")))
    taken = (mix_sources(keyed.select(F.col("_key").alias("doc_id"), "text", "source"))
             .filter("size > 0").groupBy(F.col("doc_id").alias("_key"))
             .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times"))
             .filter("_times > 0"))
    return (keyed.filter(F.col("text").rlike(WORD)).join(taken, "_key")
            .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(docs.columns))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole documents table by the standard weights."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
