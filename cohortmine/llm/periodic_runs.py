"""Periodic runs in texts: stretches of words that repeat a phrase four times or more.

A run of period q that is long enough holds two neighbouring points of the grid 0, q, 2q,
... of its text, from which the words agree for more than 2q places.  All such pairs of all
periods are only n log n, and comparing a few words rejects nearly every one.  For the rest
the run's ends follow from how far the text agrees with itself before and after the pair.

``Extensions`` answers that without walking along the run.  It sorts only the suffixes at
positions of a difference cover: of any two positions, both lie the same few words before
covered ones.  Those words are compared one by one, and what follows is the least common
prefix between the two suffixes in sorted order, a range minimum.

Each text is searched as a whole by one task; memory is some 300 bytes a word of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.llm.text_arrays import run_hashes, span_hashes, text_slices, word_bounds

LEAST_REPEATS = 4
LEAST_WORDS = 6
# Every difference modulo 13 is one of two of these residues.
CYCLE = 13
COVER = (0, 1, 3, 9)
# Pairs of positions that are compared at a time.
PAIRS = 1 << 20

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Extensions:
    """For two positions of a sequence, the number of equal items from there on.

    The last item must occur nowhere else.
    """

    shift = np.array([[next(d for d in range(CYCLE)
                            if (i + d) % CYCLE in COVER and (j + d) % CYCLE in COVER)
                       for j in range(CYCLE)] for i in range(CYCLE)])

    def __init__(self, items: np.ndarray):
        self.items = np.concatenate([items, np.arange(2 * CYCLE, dtype=items.dtype)])
        covered = np.isin(np.arange(len(items)) % CYCLE, COVER)
        places = np.flatnonzero(covered)
        slot = np.cumsum(covered) - 1
        # Suffixes are sorted by runs of 1, 2, 4, ... blocks of CYCLE items.
        names = [np.unique(run_hashes(self.items, CYCLE)[places], return_inverse=True)[1]]

        def later(blocks: int) -> np.ndarray:
            """The slot so many blocks on; past the end, one slot more than there are."""
            at = places + blocks * CYCLE
            return np.where(at < len(items), slot[np.minimum(at, len(items) - 1)], len(places))

        while names[-1].max() + 1 < len(places):
            following = np.append(names[-1] + 1, 0)[later(1 << (len(names) - 1))]
            names.append(np.unique(names[-1] * (len(places) + 1) + following,
                                   return_inverse=True)[1])
        order = np.argsort(names[-1])
        a, b = order[:-1], order[1:]
        common = np.zeros(len(a), np.int64)
        for k in range(len(names) - 2, -1, -1):
            known = np.append(names[k], -1)
            same = (known[a] == known[b]) & (known[a] >= 0)
            onwards = np.append(later(1 << k), len(places))
            a, b = np.where(same, onwards[a], a), np.where(same, onwards[b], b)
            common += same.astype(np.int64) << k
        self.slot, self.rank = slot, names[-1]
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _walk(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal items from i and j on, counted one by one up to ``most``."""
        found, going = np.zeros(len(i), np.int64), np.arange(len(i))
        for k in range(CYCLE):
            going = going[k < most[going]]
            going = going[self.items[i[going] + k] == self.items[j[going] + k]]
            found[going] += 1
        return found

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal items from each i and its j on; the two must differ."""
        first = self.shift[i % CYCLE, j % CYCLE]
        found = self._walk(i, j, first)
        whole = np.flatnonzero(found == first)
        whole = whole[np.maximum(i, j)[whole] + first[whole] < len(self.slot)]
        a, b = (self.rank[self.slot[x[whole] + first[whole]]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        blocks = np.empty(len(whole), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            blocks[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        found[whole] += blocks * CYCLE
        found[whole] += self._walk(i[whole] + found[whole], j[whole] + found[whole],
                                   np.full(len(whole), CYCLE))
        return found


def grid_pairs(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, position and period of all grid pairs, a bounded number at a time.

    ``counts`` are the words of each text; a position p is paired with p + period.
    """
    periods = np.where(counts < LEAST_WORDS, 0, counts // LEAST_REPEATS)
    text = np.repeat(np.arange(len(counts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    pairs = (counts[text] - 1) // period
    total = np.cumsum(pairs)
    first = 0
    while first < len(text):
        done = total[first] - pairs[first]
        end = max(first + 1, int(np.searchsorted(total, done + PAIRS, side="right")))
        part = slice(first, end)
        step = np.arange(total[end - 1] - done) - np.repeat(total[part] - pairs[part] - done,
                                                           pairs[part])
        q = np.repeat(period[part], pairs[part])
        yield np.repeat(text[part], pairs[part]), step * q, q
        first = end


def join_texts(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one sequence, with an item of its own before, between and after them.

    Returns the sequence and the place of each text's first word.
    """
    first = np.cumsum(counts) - counts + np.arange(len(counts)) + 1
    joined = np.empty(len(words) + len(counts) + 1, np.uint64)
    is_word = np.ones(len(joined), bool)
    is_word[np.append(first - 1, len(joined) - 1)] = False
    joined[is_word] = words
    joined[~is_word] = np.arange(1 << 20, (1 << 20) + len(counts) + 1, dtype=np.uint64)
    return joined, first


def find_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows of (text, start, length, period): all runs, by text, start and period.

    ``words`` are the hashed words of texts with ``counts`` words each.
    """
    joined, first = join_texts(words, counts)
    kept = []
    for text, start, period in grid_pairs(counts):
        at = first[text] + start
        for k in range(CYCLE):
            other = np.minimum(at + period + k, len(joined) - 1)
            same = (joined[other - period] == joined[other]) | (k > 2 * period)
            text, start, period, at = text[same], start[same], period[same], at[same]
        kept.append(np.stack([text, start, period]))
    text, start, period = np.concatenate(kept, axis=1) if kept else np.empty((3, 0), np.int64)
    if not len(text):
        return np.empty((0, 4), np.int64)
    some, text = np.unique(text, return_inverse=True)
    owner = np.repeat(np.arange(len(counts)), counts)
    joined, first = join_texts(words[np.isin(owner, some)], counts[some])
    at = first[text] + start
    onwards = Extensions(joined)(at, at + period)
    last = len(joined) - 1
    back = Extensions(joined[::-1])(last - at + 1, last - at - period + 1)
    start, length = start - back, back + period + onwards
    long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    runs = np.stack([some[text], start, length, period], axis=1)[long]
    # The same stretch also shows with multiples of its period; the smallest comes first.
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, of each run only its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``runs`` and ``collapsed`` to every row.

    ``runs`` lists start (a word's number from 0), length and period in words: each stretch
    of at least six words in which a phrase repeats four times or more, with its smallest
    period, as far as it goes.  ``collapsed`` is the text with one blank between words and
    each run cut to its first period.  A null or empty text has no runs and an empty
    ``collapsed``.  Other columns stay, but for earlier ones of these two names; repeated
    rows repeat.
    """
    docs = docs.drop("runs", "collapsed")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column(text)):
                starts, ends, owner = word_bounds(data, offsets)
                counts = np.bincount(owner, minlength=end - begin)
                runs = find_runs(span_hashes(data, starts, ends), counts)
                cuts = np.searchsorted(runs[:, 0], np.arange(end - begin + 1))
                whole = data.tobytes()
                collapsed = [collapse(whole[offsets[k]:offsets[k + 1]].split(),
                                      runs[cuts[k]:cuts[k + 1], 1:]) for k in range(end - begin)]
                found = pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(runs[:, k])) for k in (1, 2, 3)],
                    ["start", "length", "period"])
                rows = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), found),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    [*batch.schema.names, "runs", "collapsed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(search, f"{schema}, runs {RUNS}, collapsed string")


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one that repeats most, and digests.

    The leading run has the greatest length for its period (then the smallest start, then
    period); its columns are null without runs.  ``runs_sha256`` covers a line
    ``start,length,period`` per run and ``collapsed_sha256`` the collapsed text.
    """
    found = collapse_runs(docs.select("doc_id", "text")).drop("text")

    def ahead(a: F.Column, b: F.Column) -> F.Column:
        """Negative if run a leads run b; whole numbers, so that equal ratios tie."""
        ratio = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(F.nullif(F.signum(ratio), F.lit(0.0)),
                          F.nullif(F.signum(a["start"] - b["start"]), F.lit(0.0)),
                          F.signum(a["period"] - b["period"])).cast("int")

    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    lead = F.col("lead")
    return found.withColumn("lead", F.get(F.array_sort("runs", ahead), 0)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), lead["start"].alias("start"),
        lead["length"].alias("length"), lead["period"].alias("period"),
        F.floor(lead["length"] * 1000 / lead["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
