"""Count byte-level BPE tokens by merging whole batches of words at once.

Texts are cut into pre-tokens, and each distinct pre-token is encoded once per
batch.  Their symbols lie in one ragged NumPy array.  In every step each sequence
applies its own lowest-ranked pair, wherever it occurs, and all sequences do so
together; what survives when no pair is left is the number of tokens.  A very long word
would keep the others waiting for thousands of steps, so it is merged by itself, in steps
that touch only the places they merge.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.text_arrays import map_batches

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# Counts of this many distinct pre-tokens are remembered by each Python worker.
REMEMBERED = 500_000
# Pre-tokens of more bytes are merged by themselves.
LONG_WORD = 8192

# The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
             r"|\s+(?!\S)|\s+")


def byte_letters() -> dict[int, str]:
    """The printable letter by which vocabulary files write each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class MergeCounter:
    """Token counts under the merge ranks of one vocabulary file."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, cut = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        if cut["add_prefix_space"] or model["ignore_merges"]:
            raise ValueError(f"{path} asks for a prefix space or whole-word lookup")
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.byte_ids = np.array([ids[c] for _, c in sorted(byte_letters().items())], np.int64)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pre_token = regex.compile(PRE_TOKEN)
        self.known: dict[str, int] = {}

    def pair_ranks(self, symbols: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol; past all ranks where there is none."""
        pair = (symbols[:-1] << 32) | symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[at] == pair) & (sequence[:-1] == sequence[1:])
        return np.append(np.where(known, self.ranks[at], len(self.pairs)), len(self.pairs))

    def count_sequences(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each of the consecutive byte sequences in ``data``."""
        none = len(self.pairs)
        total = np.zeros(len(lengths), np.int64)
        symbols, sequence = self.byte_ids[data], np.repeat(np.arange(len(lengths)), lengths)
        while len(symbols):
            rank = self.pair_ranks(symbols, sequence)
            first = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1]))
            sizes = np.diff(np.append(first, len(symbols)))
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == none
            total[sequence[first[done]]] = sizes[done]
            merge = (rank == np.repeat(lowest, sizes)) & (rank < none)
            # In a run such as "aaaa" every other place starts a pair.
            place = np.arange(len(merge))
            run = place - np.maximum.accumulate(np.where(merge, -1, place))
            merge &= run % 2 == 1
            symbols = np.where(merge, self.merged[np.minimum(rank, none - 1)], symbols)
            keep = np.repeat(~done, sizes)
            keep[1:] &= ~merge[:-1]
            symbols, sequence = symbols[keep], sequence[keep]
        return total

    def count_long(self, data: np.ndarray) -> int:
        """Tokens of one long byte sequence.

        The places of each pair are kept by its rank, so a step touches only those that it
        merges, and time grows with the length and not with its square.
        """
        none, size = len(self.pairs), len(data)
        # Symbols 1 to size form a chain; -1 on either side pairs with nothing.
        symbols = np.concatenate([[-1], self.byte_ids[data], [-1]])
        after, before = np.arange(1, size + 3), np.arange(-1, size + 1)
        places: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def rank_of(at: np.ndarray) -> np.ndarray:
            pair = (symbols[at] << 32) | symbols[after[at]]
            found = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
            return np.where(self.pairs[found] == pair, self.ranks[found], none)

        def note(at: np.ndarray) -> None:
            rank = rank_of(at)
            order = np.argsort(rank, kind="stable")
            order = order[:np.searchsorted(rank, none, sorter=order)]
            at, rank = at[order], rank[order]
            first = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, part in zip(rank[first].tolist(), np.split(at, first[1:])):
                if r not in places:
                    places[r] = []
                    heappush(ranks, r)
                places[r].append(part)

        note(np.arange(1, size))
        left = size
        while ranks:
            lowest = heappop(ranks)
            at = np.unique(np.concatenate(places.pop(lowest)))
            at = at[symbols[at] >= 0]
            at = at[rank_of(at) == lowest]
            if not len(at):
                continue
            # In a run such as "aaaa" every other place starts a pair.
            apart = np.append(True, after[at[:-1]] != at[1:])
            start = np.maximum.accumulate(np.where(apart, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - start) % 2 == 0]
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[lowest], -1
            after[at] = after[gone]
            before[after[at]] = at
            left -= len(at)
            note(np.unique(np.concatenate([before[at], at])))
        return left

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; strings of special tokens count as one, nulls as none."""
        totals, cut = [0] * len(texts), []
        for k, text in enumerate(texts):
            parts = [text or ""]
            if self.special and text:
                parts = self.special.split(text)
                totals[k] = len(parts) - 1
            cut.append([w for part in parts for w in self.pre_token.findall(part)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new, long = [], []
        for word in set().union(*cut) - self.known.keys():
            (new if len(data := word.encode()) <= LONG_WORD else long).append((word, data))
        for word, data in long:
            self.known[word] = self.count_long(np.frombuffer(data, np.uint8))
        if new:
            words, coded = zip(*new)
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            data = np.frombuffer(b"".join(coded), np.uint8)
            self.known.update(zip(words, self.count_sequences(data, lengths).tolist()))
        known = self.known.__getitem__
        totals = [n + sum(map(known, words)) for n, words in zip(totals, cut)]
        for word, _ in long:  # remembering these would take their own size in memory
            del self.known[word]
        return totals


@lru_cache(maxsize=2)
def merge_counter(path: str) -> MergeCounter:
    """The counter of a vocabulary file, read once per Python process."""
    return MergeCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, context_tokens: int = CONTEXT_TOKENS
                 ) -> DataFrame:
    """UTF-8 bytes and tokens of each document: doc_id, n_bytes, n_tokens, over_limit.

    ``vocabulary`` is the path of a byte-level BPE file that every worker can read.
    ``over_limit`` marks texts of more than ``context_tokens`` tokens.  Null and
    empty texts have no tokens.  Repeated rows and rows without an id stay; other
    columns are ignored.
    """

    def count(batch):
        counter, texts = merge_counter(vocabulary), batch.column("text")
        size = batch.column("n_bytes").to_numpy()
        group = np.cumsum(size) // (4 << 20)
        for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(group)) + 1):
            if len(part):
                rows = slice(int(part[0]), int(part[-1]) + 1)
                tokens = np.array(counter.count(texts[rows].to_pylist()), np.int64)
                yield {"doc_id": batch.column("doc_id")[rows], "n_bytes": size[rows],
                       "n_tokens": tokens, "over_limit": pa.array(tokens > context_tokens)}

    kind = docs.schema["doc_id"].dataType.simpleString()
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return map_batches(docs.select("doc_id", "text", size), count,
                       f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def run_count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document of the table.

    The vocabulary file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
