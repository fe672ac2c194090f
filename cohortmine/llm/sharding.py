"""Deal documents into shards of equal bytes that keep copies of a text together.

Balanced label propagation: documents with equal texts are linked.  Linked documents
start in shards by a hash of their ids.  In every round each of them wants to go where
most bytes of its neighbours lie, and a shard lets in as many as its quota of bytes
has room for, so links across shards become fewer while no shard overflows.
Documents without links then fill the rest of each quota.  All steps are Spark
functions and joins over a few numbers per document; texts are read once and never
shuffled.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.running_totals import hash_key, running_total
from cohortmine.session import cut_lineage

SHARDS = 16
ROUNDS = 3
# Texts without links are dealt by size, in tiers of more than these parts of a shard.
TIERS = (20, 200)


def _shard_loads(placed: DataFrame, shards: int) -> list[int]:
    """Bytes placed in each shard."""
    loads = dict.fromkeys(range(shards), 0)
    loads.update(tuple(r) for r in placed.groupBy("shard").agg(F.sum("size")).collect())
    return [loads[s] for s in range(shards)]


def _of_shard(values: list[int], shard: str) -> F.Column:
    """The value that belongs to the shard number in a column."""
    return F.element_at(F.array(*(F.lit(int(v)).cast("long") for v in values)),
                        (F.col(shard) + 1).cast("int"))


def propagate_shards(linked: DataFrame, quota: int, shards: int, rounds: int) -> DataFrame:
    """Shards for ``linked (row, link, size)``: the same rows with a column ``shard``.

    Rows of one ``link`` are neighbours.  Rows for which no shard had room keep the
    shard of their hash.
    """
    # Neighbours stand together in the order in which a full shard admits them; rows
    # of one large link still differ in the low bits, so they can be cut anywhere.
    order = F.shiftleft(F.shiftrightunsigned(F.xxhash64("link"), 58), 56) + F.shiftrightunsigned(
        F.xxhash64("row"), 8)
    placed = linked.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    placed = cut_lineage(placed.withColumn("order", order), "shards")
    for _ in range(rounds):
        room = [max(0, quota - load) for load in _shard_loads(placed, shards)]
        wish = (placed.groupBy("link", "shard").agg(F.sum("size").alias("bytes"))
                .groupBy("link").agg(F.max_by("shard", F.struct(
                    "bytes", F.xxhash64("link", "shard"))).alias("wish")))
        placed = placed.join(wish, "link")
        movers = running_total(placed.filter("shard <> wish"), ["wish"], "order", "size", "ahead",
                               ["row"])
        let_in = F.col("ahead") + F.col("size") <= _of_shard(room, "wish")
        moved = movers.withColumn("shard", F.when(let_in, F.col("wish")).otherwise(F.col("shard")))
        placed = cut_lineage(placed.filter("shard = wish").drop("wish")
                             .unionByName(moved.drop("wish", "ahead")), "shards")
    return placed.drop("order")


def _fill(free: DataFrame, size: int, loads: list[int], quota: int) -> DataFrame:
    """Deal rows of ``size`` bytes in all over the room that each shard has left."""
    ends = list(accumulate(max(0, quota - load) for load in loads))
    free = running_total(free.withColumn("order", hash_key("row")).withColumn("all", F.lit(0)),
                         ["all"], "order", "size", "ahead", ["row"])
    middle = (F.col("ahead") + F.col("size") / 2) * (ends[-1] / size)
    passed = sum((F.when(middle >= end, 1).otherwise(0) for end in ends[:-1]), F.lit(0))
    return free.withColumn("shard", passed.cast("int")).drop("order", "all", "ahead")


def assign_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Shard and slot of every row of ``docs (doc_id, text)``.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law (``bytes``: shards have
    nearly equal sizes), shard, slot (a gapless number within the shard) and
    grown_shard (null; only a law by key can tell it).  Null texts count as empty.
    Repeated rows are dealt like copies; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link"))
    # Equal rows are told apart by a running number, so each can get its own place.
    docs = cut_lineage(docs.withColumn("row", F.monotonically_increasing_id()), "documents")
    total = docs.agg(F.sum("size")).first()[0] or 0
    quota = -(-total // shards)

    links = docs.groupBy("link").agg(F.count("*").alias("n")).filter("n > 1").select("link")
    linked = propagate_shards(docs.join(links, "link").select("row", "link", "size"),
                              quota, shards, rounds)
    # A shard above its quota gives up rows; they are dealt like those without links.
    fits = F.col("ahead") + F.col("size") <= quota
    kept = running_total(linked.withColumn("order", hash_key("link", "row")), ["shard"], "order",
                         "size", "ahead", ["row"]).filter(fits).select("row", "shard")
    tier = sum((F.when(F.col("size") * part > quota, 0).otherwise(1) for part in TIERS), F.lit(0))
    docs = cut_lineage(docs.join(kept, "row", "left").withColumn("tier", tier), "documents")
    placed, free = docs.filter("shard IS NOT NULL"), docs.filter("shard IS NULL").drop("shard")
    loads = _shard_loads(placed, shards)
    # Large texts first: smaller ones then even out what those leave.
    for k, size in sorted(free.groupBy("tier").agg(F.sum("size")).collect()):
        part = cut_lineage(_fill(free.filter(F.col("tier") == k), size, loads, quota), "shards")
        loads = [sum(both) for both in zip(loads, _shard_loads(part, shards))]
        placed = placed.unionByName(part)
    placed = running_total(placed.withColumn("order", hash_key("row")).withColumn(
        "one", F.lit(1).cast("long")), ["shard"], "order", "one", "slot", ["row"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def run_assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of the whole documents table."""
    return assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
