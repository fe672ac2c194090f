"""Exact similarity join of documents by the Jaccard index of their word shingles.

Two documents link when their sets of five-word shingles overlap to at least 80
percent of their union.  The join is exact; no link between different texts is
lost, and none is emitted for copies of one text.

1. **Reduce.**  A linked document shares at least 80 percent of its shingles.  A
   fixed third of all hash values is checked for occurring elsewhere; documents
   that miss more of it than a link allows are done.
2. **Collapse.**  Equal sets are one class, represented by its smallest id.
3. **Small sets** (at most ``light_limit`` shingles) are enumerated: sets of n and
   m shingles link exactly when they share a subset of ``needed_overlap(n, m)``
   members, so equal subset keys are links and need no check.
4. **Large sets** go through inverted lists of their rarest shingles.  Each list
   first compares its members with its most central one, which joins most of a
   large group of near copies at the cost of one comparison each; then lists
   compare only members still in different components.

The border between 3 and 4 is the size from which the subsets of a set outnumber
the list entries it would meet (``light_limit``).
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.components import connected_components
from cohortmine.llm.repeats import distinct_documents, shared_items
from cohortmine.llm.text_arrays import map_batches, shingle_sets, text_slices
from cohortmine.session import LineageScope, cut_lineage

# Links need 100 * |intersection| >= PERCENT * |union|.
PERCENT = 80
# Share of hash values looked at in the first step.
CHECKED_SHARE = 1 / 3
# Sizes up to this one may be enumerated; beyond it subsets are too many at any cost.
LARGEST_LIGHT = 16


def needed_overlap(n: int, m: int) -> int:
    """Fewest common members with which sets of n and m members link."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


def partner_sizes(n: int) -> list[int]:
    """Sizes of the sets that a set of n members can link with."""
    low = -(-PERCENT * n // 100)
    return list(range(max(low, 1), 100 * n // PERCENT + 1))


def subset_keys(n: int) -> int:
    """How many subset keys a set of n members is enumerated into."""
    return sum(comb(n, needed_overlap(n, m)) for m in partner_sizes(n))


def light_limit(lists: dict[int, float]) -> int:
    """Largest size whose subsets are no more than the list entries a set of it meets.

    ``lists`` has the mean number of list entries met by sets of each size.
    """
    return max((n for n, met in lists.items()
                if n <= LARGEST_LIGHT and subset_keys(n) <= met), default=0)


def document_sets(docs: DataFrame) -> DataFrame:
    """Shingle set of each document: (doc_id, n_shingles, shingles), hashes ascending."""

    def sets(batch):
        for first, end, data, offsets in text_slices(batch.column("text")):
            hashes, text = shingle_sets(data, offsets)
            counts = np.bincount(text, minlength=end - first)
            bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield {"doc_id": batch.column("doc_id").slice(first, end - first),
                   "n_shingles": counts.astype(np.int64),
                   "shingles": pa.ListArray.from_arrays(bounds, hashes.view(np.int64))}

    return map_batches(docs.select("doc_id", "text"), sets,
                       "doc_id long, n_shingles long, shingles array<long>")


def set_sizes(docs: DataFrame) -> DataFrame:
    """Per document: n_shingles, and n_checked, how many lie in the checked share."""
    limit = np.uint64(int(CHECKED_SHARE * 2 ** 64))

    def sizes(batch):
        for first, end, data, offsets in text_slices(batch.column("text")):
            hashes, text = shingle_sets(data, offsets)
            yield {"doc_id": batch.column("doc_id").slice(first, end - first),
                   "n_shingles": np.bincount(text, minlength=end - first).astype(np.int64),
                   "n_checked": np.bincount(text[hashes < limit],
                                            minlength=end - first).astype(np.int64)}

    return map_batches(docs.select("doc_id", "text"), sizes,
                       "doc_id long, n_shingles long, n_checked long")


def checked_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text that lie in the checked share of hash values."""
    hashes, text = shingle_sets(data, offsets)
    keep = hashes < np.uint64(int(CHECKED_SHARE * 2 ** 64))
    return hashes[keep], text[keep]


def _allowed_misses(n: str) -> str:
    """Members that a set of n may have outside a set it links with."""
    return f"({n} - ({PERCENT} * {n} + 99) div 100)"


def possible_links(docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Ids of documents with few enough unshared shingles to link with any other."""
    shared = (shared_items(docs, checked_shingles).groupBy("doc_id")
              .agg(F.count("*").alias("n_shared")))
    return (sizes.filter("n_shingles > 0").join(shared, "doc_id", "left")
            .filter(f"n_checked - coalesce(n_shared, 0) <= {_allowed_misses('n_shingles')}")
            .select("doc_id"))


def _light_links(sets: DataFrame, limit: int) -> DataFrame:
    """Links among sets of at most ``limit`` members, by equal subsets of the needed size."""
    from itertools import combinations

    from cohortmine.llm.text_arrays import mix

    def keys(batch):
        ids, owner, own, other, key = batch.column("doc_id").to_numpy(), [], [], [], []
        members = batch.column("shingles").to_pylist()
        for doc, hashes in zip(ids, members):
            n, values = len(hashes), mix(np.array(hashes, np.int64).view(np.uint64))
            for m in partner_sizes(n):
                if m > limit:
                    continue
                picks = np.array(list(combinations(range(n), needed_overlap(n, m))), np.int64)
                if picks.size:
                    sums = values[picks].sum(axis=1, dtype=np.uint64)
                    owner.append(np.full(len(sums), doc))
                    own.append(np.full(len(sums), n))
                    other.append(np.full(len(sums), m))
                    key.append(sums.view(np.int64))
        if key:
            yield {"doc_id": np.concatenate(owner), "n": np.concatenate(own),
                   "m": np.concatenate(other), "subset": np.concatenate(key)}

    entries = map_batches(sets.filter(F.col("n_shingles") <= limit).select("doc_id", "shingles"),
                          keys, "doc_id long, n long, m long, subset long")
    first = entries.groupBy("n", "m", "subset").agg(F.min("doc_id").alias("first"))
    # A set of n members links with every set of m members under the same subset;
    # linking both sides to the other's first member connects them all.
    other = first.select(F.col("m").alias("n"), F.col("n").alias("m"), "subset", "first")
    return (entries.join(other, ["n", "m", "subset"]).filter("doc_id <> first")
            .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct())


def _list_entries(sets: DataFrame) -> DataFrame:
    """Inverted lists: the rarest shingles of each set that a link must touch.

    Columns: token, doc_id, n, at (place in the set's order from rare to common)
    and weight (how widely the set's shingles are shared).
    """
    members = sets.select("doc_id", F.col("n_shingles").alias("n"),
                          F.explode("shingles").alias("token"))
    common = (members.groupBy("token").agg(F.count("*").alias("sets")).filter("sets > 1"))
    ordered = (members.join(common, "token").groupBy("doc_id", "n")
               .agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("shared")))
    return (ordered.withColumn("alone", F.col("n") - F.size("shared"))
            .withColumn("weight", F.aggregate("shared", F.lit(0.0), lambda t, x: t + x["sets"])
                        / F.col("n"))
            .select("doc_id", "n", "alone", "weight", F.posexplode("shared").alias("k", "entry"))
            .select("doc_id", "n", "weight", F.col("entry.token").alias("token"),
                    (F.col("alone") + F.col("k")).alias("at"))
            .filter(f"at <= {_allowed_misses('n')}"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets really link."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("both", both)
            .filter(100 * F.col("both")
                    >= PERCENT * (F.size("left") + F.size("right") - F.col("both")))
            .select("a", "b"))


def _heavy_links(sets: DataFrame, entries: DataFrame) -> DataFrame:
    """Links found through inverted lists, enough to connect every component."""
    centre = entries.groupBy("token").agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("minus"), "n")).alias("c"))
    near = (entries.join(centre, "token")
            .select(F.col("doc_id").alias("a"), (-F.col("c.minus")).alias("b"), "n",
                    F.col("c.n").alias("m"), F.col("c.weight").alias("weight"))
            .filter("a <> b")
            .filter(f"100 * least(n, m) >= {PERCENT} * greatest(n, m)"))
    # One comparison for each document: with the most central set that it meets.
    near = near.groupBy("a").agg(F.max_by("b", F.struct("weight", -F.col("b"))).alias("b"))
    star = cut_lineage(_verified(near, sets), "links")

    groups = connected_components(star)
    entries = (entries.join(groups, entries["doc_id"] == groups["node"], "left")
               .select("token", "doc_id", "n", "at",
                       F.coalesce("component", "doc_id").alias("component")))
    entries = cut_lineage(entries, "entries")
    # A list whose members are connected already has nothing more to give.
    open_lists = (entries.groupBy("token")
                  .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .filter("low <> high").select("token"))
    entries = entries.join(open_lists, "token")
    small = entries.select("token", *(F.col(c).alias(f"{c}_a")
                                      for c in ("doc_id", "n", "at", "component")))
    large = entries.select("token", *(F.col(c).alias(f"{c}_b")
                                      for c in ("doc_id", "n", "at", "component")))
    # After a first common shingle at places at_a and at_b, no more than
    # least(n_a - at_a, n_b - at_b) members can be common.
    small = small.filter(f"{100 + PERCENT} * (n_a - at_a) >= {2 * PERCENT} * n_a")
    pairs = (small.join(large, "token")
             .filter("(n_a < n_b OR (n_a = n_b AND doc_id_a < doc_id_b))"
                     " AND component_a <> component_b")
             .filter(f"100 * n_a >= {PERCENT} * n_b")
             .filter(f"{100 + PERCENT} * least(n_a - at_a, n_b - at_b)"
                     f" >= {PERCENT} * (n_a + n_b)")
             .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())
    return star.union(_verified(pairs, sets))


def link_similar_documents(docs: DataFrame) -> DataFrame:
    """Shingle count and component of every document of ``docs (doc_id, text)``.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links, the document itself included.  A null, empty or blank text has no
    shingles and links with nothing; texts of fewer than five words link when
    their words are equal.  Repeated rows give repeated result rows, rows
    without a doc_id are left out, and other columns are ignored.
    """
    docs = distinct_documents(docs)
    sizes = cut_lineage(set_sizes(docs), "sizes")
    possible = possible_links(docs, sizes)
    # Once classes stand for them, the sets of all documents need no more room on disk.
    with LineageScope(docs.sparkSession) as scope:
        sets = scope.cut(document_sets(docs.join(possible.distinct(), "doc_id")), "sets")
        equal = ["n_shingles", "x", "y"]
        marked = sets.select("doc_id", "n_shingles", F.xxhash64("shingles").alias("x"),
                             F.xxhash64(F.lit(1), F.reverse("shingles")).alias("y"))
        first = marked.groupBy(*equal).agg(F.min("doc_id").alias("first"))
        copies = cut_lineage(
            marked.join(first, equal).filter("doc_id <> first")
            .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct(), "links")
        classes = cut_lineage(
            sets.join(first.select(F.col("first").alias("doc_id")).distinct(), "doc_id")
            .dropDuplicates(["doc_id"]), "classes")

    entries = cut_lineage(_list_entries(classes), "entries")
    per_list = entries.groupBy("token").agg(F.count("*").alias("members"))
    met = (entries.filter(F.col("n") <= LARGEST_LIGHT).join(per_list, "token")
           .groupBy("n", "doc_id").agg(F.sum("members").alias("met"))
           .groupBy("n").agg(F.avg("met").alias("met")))
    limit = light_limit({row["n"]: row["met"] for row in met.collect()})
    # Partners of a large set can be a little smaller than the border.
    heavy = entries.filter(100 * F.col("n") >= PERCENT * (limit + 1))
    links = copies.union(_heavy_links(classes, heavy))
    if limit:
        links = links.union(_light_links(classes, limit))

    groups = connected_components(links)
    return (sizes.join(groups, sizes["doc_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id")))


def run_link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the whole documents table."""
    return link_similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component, that with the smallest id.

    Rows are numbered first, so rows that repeat an id or have none count as
    documents of their own; a row without an id stays only if its component has no other.
    The numbers are written with the rows, because a second reading may number them anew.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = link_similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    kept = (groups.select(F.col("doc_id").alias("_row"), "component_id")
            .join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))
                 .alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)
