"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up one weight per term.  The factorization machine also gives
every term a short vector, and each pair of terms in a text adds the product of
its vectors: an insult beside the mention of a group can weigh more than both do
apart, also for pairs that never met in training.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.held_out import is_held_out
from cohortmine.llm.text_arrays import (distinct_per_text, map_batches, span_hashes, text_slices,
                                        word_bounds)
from cohortmine.session import cut_lineage

# The model learns from at most this many labelled texts.
SAMPLE_ROWS = 20_000
TERM_BITS = 20
# Terms that tell the classes apart best; the others carry no weight.
TERMS = 4096
FACTORS = 8
TOXIC_FROM = 0.3

# Longer words also count as their first bytes, so inflected forms share a term.
STEMS = (4, 5, 6)

# Words are runs of ASCII letters, digits and bytes above 127.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def hashed_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text, and their text numbers."""
    starts, ends, text = word_bounds(data, offsets, _BREAKS)
    stems = [np.flatnonzero(ends - starts > n) for n in STEMS]
    starts, ends, text = (np.concatenate(x) for x in (
        [starts, *(starts[s] for s in stems)],
        [ends, *(starts[s] + n for s, n in zip(stems, STEMS))],
        [text, *(text[s] for s in stems)]))
    terms = span_hashes(data, starts, ends, fold_case=True) >> np.uint64(64 - TERM_BITS)
    return distinct_per_text(terms, text)


class FactorizationMachine:
    """Linear weights and pairwise factors of the terms that matter."""

    def __init__(self, chosen: np.ndarray, slot: np.ndarray, text: np.ndarray, toxic: np.ndarray,
                 steps: int = 1000, batch: int = 256):
        """Learn from (place in ``chosen``, text number) pairs and a 0/1 label per text.

        ``chosen`` are at most ``TERMS`` hashed terms; all others are ignored.
        """
        rng = np.random.default_rng(11)
        share = toxic.mean()
        self.slot = np.full(1 << TERM_BITS, -1, np.int32)
        self.slot[chosen] = np.arange(len(chosen))
        self.bias = np.float32(np.log(share / (1 - share)))
        self.linear = np.zeros(TERMS, np.float32)
        self.factors = rng.normal(0, 0.02, (TERMS, FACTORS)).astype(np.float32)

        bounds = np.searchsorted(text, np.arange(len(toxic) + 1))
        squares = [np.full(TERMS, 1e-2, np.float32), np.full((TERMS, FACTORS), 1e-2, np.float32)]
        for _ in range(max(1, steps * batch // len(toxic))):
            order = rng.permutation(len(toxic))
            for rows in np.array_split(order, max(1, len(order) // batch)):
                x = np.zeros((len(rows), TERMS), np.float32)
                for i, r in enumerate(rows):
                    x[i, slot[bounds[r]:bounds[r + 1]]] = 1
                sums = x @ self.factors
                raw = self.bias + x @ self.linear + 0.5 * (
                    (sums ** 2).sum(axis=1) - x @ (self.factors ** 2).sum(axis=1))
                error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[rows]
                error = (error / len(rows)).astype(np.float32)
                steps = [x.T @ error + 1e-5 * self.linear,
                         x.T @ (error[:, None] * sums) - self.factors * (x.T @ error)[:, None]
                         + 1e-5 * self.factors]
                for value, square, step in zip((self.linear, self.factors), squares, steps):
                    square += step ** 2
                    value -= 0.1 * step / np.sqrt(square)
                self.bias -= error.sum()

    def score(self, terms: np.ndarray, text: np.ndarray, rows: int) -> np.ndarray:
        """Probability that each text is toxic."""
        slot = self.slot[terms]
        text, slot = text[slot >= 0], slot[slot >= 0]
        raw = self.bias + np.bincount(text, self.linear[slot], rows)
        raw -= 0.5 * np.bincount(text, (self.factors ** 2).sum(axis=1)[slot], rows)
        for k in range(FACTORS):
            raw += 0.5 * np.bincount(text, self.factors[slot, k], rows) ** 2
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def telling_terms(rows: DataFrame) -> tuple[np.ndarray, int, int]:
    """The ``TERMS`` terms of ``rows (toxic, text)`` that tell the classes apart best.

    Returns them with the number of rows and of toxic ones.  Tasks count terms per batch
    and Spark adds the counts up, so the driver sees no more terms than it returns.
    """

    def count(batch):
        for first, end, data, offsets in text_slices(batch.column("text")):
            toxic = batch.column("toxic").slice(first, end - first).to_numpy()
            terms, text = hashed_terms(data, offsets)
            seen, place = np.unique(terms, return_inverse=True)
            yield {"term": np.append(seen.astype(np.int64), -1),
                   "texts": np.append(np.bincount(place, minlength=len(seen)), len(toxic)),
                   "hits": np.append(np.bincount(place, toxic[text], len(seen)), toxic.sum())
                   .astype(np.int64)}

    counts = cut_lineage(map_batches(rows, count, "term long, texts long, hits long")
                         .groupBy("term").agg(F.sum("texts").alias("texts"),
                                              F.sum("hits").alias("hits")), "terms")
    total = counts.filter("term = -1").first()
    if total is None:
        return np.empty(0, np.int64), 0, 0
    share = total["hits"] / total["texts"]
    contrast = F.abs(F.col("hits") - share * F.col("texts")) / F.sqrt(
        F.col("texts") * share * (1 - share) + 1)
    best = counts.filter("term >= 0").orderBy(contrast.desc(), "term").limit(TERMS)
    return (np.array([r["term"] for r in best.collect()], np.int64), total["texts"],
            total["hits"])


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> FactorizationMachine | float:
    """Learn ``toxic`` from labelled texts that are not held out.

    Uses at most ``SAMPLE_ROWS`` labels, picked by a hash of the id.  When the
    labels hold one class only or none, returns that constant score instead.  Of each text
    the driver gets only which of the ``TERMS`` chosen terms it has, however long it is.
    """
    picked = (labels.filter(~is_held_out()).filter("toxic IS NOT NULL AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    # The limit above bounds the broadcast table.
    rows = (docs.select("doc_id", "text").join(F.broadcast(cut_lineage(picked, "labels")), "doc_id")
            .select("toxic", "text"))
    chosen, texts, hits = telling_terms(rows)
    if hits in (0, texts):
        return float(hits > 0)
    place = np.full(1 << TERM_BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    def slots(batch):
        for first, end, data, offsets in text_slices(batch.column("text")):
            terms, text = hashed_terms(data, offsets)
            found = place[terms]
            text, found = text[found >= 0], found[found >= 0].astype(np.uint16)
            bounds = np.searchsorted(text, np.arange(end - first + 1))
            yield {"toxic": batch.column("toxic").slice(first, end - first),
                   "slots": [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]}

    # Sorted, so that training does not depend on how rows are dealt over tasks.
    found = sorted((bytes(r["slots"]), r["toxic"]) for r in
                   map_batches(rows, slots, "toxic int, slots binary").collect())
    toxic = np.array([t for _, t in found], np.float32)
    sizes = [len(s) // 2 for s, _ in found]
    flat = np.frombuffer(b"".join(s for s, _ in found), np.uint16).astype(np.int64)
    return FactorizationMachine(chosen, flat, np.repeat(np.arange(len(found)), sizes), toxic)


def score_toxicity(docs: DataFrame, model: FactorizationMachine | float) -> DataFrame:
    """Toxicity of each document from its text: doc_id, held_out, score, predicted.

    ``score`` lies between 0 and 1; ``predicted`` is 1 from ``TOXIC_FROM`` on.  Null
    and empty texts get the score of a text without known terms.  Repeated rows and
    rows without an id stay; other columns are ignored.
    """

    def predict(batch):
        for first, end, data, offsets in text_slices(batch.column("text")):
            rows = end - first
            if isinstance(model, float):
                score = np.full(rows, model)
            else:
                score = model.score(*hashed_terms(data, offsets), rows)
            yield {"doc_id": batch.column("doc_id").slice(first, rows),
                   "held_out": batch.column("held_out").slice(first, rows),
                   "score": score, "predicted": (score >= TOXIC_FROM).astype(np.int32)}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", is_held_out().alias("held_out"), "text"), predict,
                       f"doc_id {kind}, held_out boolean, score double, predicted int")


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document of the table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_toxicity(docs, train_toxicity_model(docs, labels))
