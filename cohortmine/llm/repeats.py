"""Find which hashed items of a text also occur in another text.

Near-duplicate search and repeated-passage removal both start with the same
question, asked of many million hashes: does this item occur anywhere else?
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.llm.text_arrays import map_batches, mix, text_slices

Extract = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def shared_items(docs: DataFrame, extract: Extract) -> DataFrame:
    """Items that two or more rows of ``docs (doc_id, text)`` hold: (doc_id, item).

    ``extract(bytes, offsets)`` returns the distinct (hash, text number) pairs of
    a slice of texts.  One shuffle deals the items out by value.  An item that
    several texts of a batch hold is settled there: the batch sends one witness of
    it, so a passage found in a third of all texts costs one entry per batch in
    its partition, and its owners are dealt evenly.

    A batch sends each partition its items as lists, ordered by document: that takes
    about half the disk of one row per item.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def lists(items: np.ndarray, owners: np.ndarray, place: np.ndarray, settled: bool) -> dict:
        """Items and owners for each partition; witnesses have no owners."""
        part = (place % np.uint64(partitions)).astype(np.int32)
        order = np.lexsort((owners, part)) if len(owners) else np.argsort(part)
        part = part[order]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        bounds = np.append(first, len(part)).astype(np.int32)
        return {"part": part[first], "settled": np.full(len(first), settled),
                "items": pa.ListArray.from_arrays(bounds, items[order].view(np.int64)),
                "doc_ids": pa.ListArray.from_arrays(
                    bounds if len(owners) else np.zeros_like(bounds), owners[order[:len(owners)]])}

    def emit(batch: pa.RecordBatch) -> Iterator[dict]:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        parts = []
        for first, _, data, offsets in text_slices(batch.column("text")):
            items, text = extract(data, offsets)
            parts.append((items, ids[first + text]))
        if not parts:
            return
        items, owner = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(items)
        items, owner = items[order], owner[order].astype(np.int64)
        new = np.ones(len(items), bool)
        new[1:] = items[1:] != items[:-1]
        alone = new.copy()
        alone[:-1] &= new[1:]
        witness, again = items[new & ~alone], ~alone
        yield lists(items[alone], owner[alone], items[alone], False)
        yield lists(witness, np.empty(0, np.int64), witness, False)
        yield lists(items[again], owner[again],
                    mix(items[again] ^ mix(owner[again].view(np.uint64))), True)

    def find(batches):
        found, owners, witnesses = [], [], []
        for batch in batches:
            settled = batch.filter(batch.column("settled"))
            yield pa.RecordBatch.from_arrays(
                [settled.column("doc_ids").flatten(), settled.column("items").flatten()],
                ["doc_id", "item"])
            batch = batch.filter(pc.invert(batch.column("settled")))
            owned = pc.greater(pc.list_value_length(batch.column("doc_ids")), 0)
            found.append(batch.filter(owned).column("items").flatten().to_numpy())
            owners.append(batch.column("doc_ids").flatten().to_numpy())
            witnesses.append(batch.filter(pc.invert(owned)).column("items").flatten().to_numpy())
        if not found:
            return
        owner = np.concatenate(owners)
        key = np.concatenate(found + witnesses)
        order = np.argsort(key)
        key = key[order]
        same = key[1:] == key[:-1]
        again = np.zeros(len(key), bool)
        again[1:] |= same
        again[:-1] |= same
        again &= order < len(owner)
        yield pa.RecordBatch.from_arrays(
            [pa.array(owner[order[again]]), pa.array(key[again])], ["doc_id", "item"])

    sent = map_batches(docs.select("doc_id", "text"), emit,
                       "part int, settled boolean, items array<long>, doc_ids array<long>")
    return (sent.repartitionById(partitions, "part")
            .mapInArrow(find, "doc_id long, item long"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, text) with whole numbers as ids; rows without an id are left out."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .filter("doc_id IS NOT NULL"))
