"""Find benchmark items inside training documents.

An item counts as leaked into a document that holds at least 80 percent of the
item's five-word shingles, however long the document is.  Plain MinHash compares
whole sets and misses a short item in a long text; containment needs only the
item's side of the sketch:

* Items are partitioned by size.  A document looks only at partitions whose items
  it is large enough to hold.
* The sketch of an item is its shingles of smallest hash, as many as a document
  may lack plus one.  A document that holds the item must hold one of them, so the
  search misses nothing.
* Candidates are then verified by counting the item's shingles in the document.

Items travel to the tasks in blocks of bounded size, each of which the driver drops
before it makes the next; documents are read in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.repeats import distinct_documents
from cohortmine.llm.text_arrays import map_batches, shingle_sets, text_buffer, text_slices
from cohortmine.session import cut_lineage

PERCENT = 80
# Items are searched in blocks of about this many bytes of text.
BLOCK_BYTES = 16 << 20

_FILTER_BITS = 20


class ItemIndex:
    """Size-partitioned sketches and full shingle sets of one block of items."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        data, offsets = text_buffer(pa.array(texts, pa.string()))
        hashes, item = shingle_sets(data, offsets, ) if len(data) else (
            np.empty(0, np.uint64), np.empty(0, np.int64))
        self.ids = np.array(ids, np.int64)
        self.sizes = np.bincount(item, minlength=len(ids))
        self.needed = -(-PERCENT * self.sizes // 100)
        place = np.arange(len(item)) - np.searchsorted(item, item)
        sketch = place <= (self.sizes - self.needed)[item]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.sketch = hashes[order], item[order], sketch[order]
        # Partition k holds the items of 2**k up to 2**(k + 1) - 1 shingles.
        self.partition = np.frexp(np.maximum(self.sizes, 1))[1] - 1
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (entry of the index, text number) pairs with equal shingles."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[maybe])
        count = np.searchsorted(self.hashes, hashes[maybe], side="right") - low
        entry = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        return entry, np.repeat(text[maybe], count)

    def search(self, hashes: np.ndarray, text: np.ndarray, sizes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items held by each text: text number, item number, shingles found."""
        entry, text = self.matches(hashes, text)
        item = self.item[entry]
        fits = 100 * sizes[text] >= PERCENT * (1 << self.partition[item])
        pair = text * len(self.ids) + item
        candidates = np.unique(pair[self.sketch[entry] & fits])
        pair, found = np.unique(pair[np.isin(pair, candidates)], return_counts=True)
        text, item = np.divmod(pair, max(len(self.ids), 1))
        held = found >= self.needed[item]
        return text[held], item[held], found[held]


def item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all of ``items (item_id, text)``, one bounded block at a time.

    ``items`` is a written table; texts must be distinct, or copies would fill one block.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows])


def distinct_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each different item text under its smallest id, and all ids by that id."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(
        "item_id IS NOT NULL AND text IS NOT NULL")
    first = items.groupBy("text").agg(F.min("item_id").alias("first"))
    members = items.join(first, "text").select("first", "item_id")
    return cut_lineage(first.select(F.col("first").alias("item_id"), "text"), "items"), members


def find_leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Returns doc_id, item_id, item_shingles and found_shingles.  Null,
    empty and blank texts match nothing.  An item of fewer than five words is
    found only in a document of exactly those words.  Repeated rows on either
    side give repeated results; rows without an id are left out.  Texts are searched
    whole, however long they are.
    """
    docs = distinct_documents(docs)
    schema = "doc_id long, first long, item_shingles long, found_shingles long"

    def search(index: ItemIndex) -> DataFrame:
        def scan(batch):
            ids = batch.column("doc_id").to_numpy()
            for first, end, data, offsets in text_slices(batch.column("text")):
                hashes, text = shingle_sets(data, offsets)
                sizes = np.bincount(text, minlength=end - first)
                text, item, found = index.search(hashes, text, sizes)
                yield {"doc_id": ids[first + text], "first": index.ids[item],
                       "item_shingles": index.sizes[item], "found_shingles": found}

        return cut_lineage(map_batches(docs, scan, schema), "leaks")

    different, members = distinct_items(items)
    found = reduce(DataFrame.union, map(search, item_blocks(different)))
    return found.join(members, "first").select(
        "doc_id", "item_id", "item_shingles", "found_shingles")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    Each row is judged by its own text: rows without an id or with a repeated one are no
    exception.  Null and empty texts hold nothing and stay.
    """
    different, _ = distinct_items(items)
    for number, index in enumerate(item_blocks(different)):
        def keep(batches, index=index):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for first, end, data, offsets in text_slices(batch.column("text")):
                    hashes, text = shingle_sets(data, offsets)
                    sizes = np.bincount(text, minlength=end - first)
                    clean[first + index.search(hashes, text, sizes)[0]] = False
                yield batch.filter(pa.array(clean))

        docs = (cut_lineage(docs, "clean") if number else docs).mapInArrow(keep, docs.schema)
    return docs


def run_find_leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items inside the documents of the whole table."""
    return find_leaked_items(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                             spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
