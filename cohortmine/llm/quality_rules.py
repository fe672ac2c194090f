"""Quality rules: plain text statistics, and how well a public tokenizer fits a text.

Running text splits into few, long and varied tokens.  Noise, tables of symbols and
broken encodings split into many short ones, fall back to single bytes, or repeat a
few tokens.  Each document is measured by characters per token, the share of byte
tokens and the entropy of its tokens, and is kept when all three lie inside the band
of its script.  Where the corpus has enough texts of the document's language, its
characters per token must also come close to what is usual in that language.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.llm.text_arrays import (SPACES, map_batches, mix, span_hashes, text_slices,
                                        word_bounds, word_runs)
from cohortmine.session import cut_lineage

TOKENIZER = "piece_bpe_32k.model"
WINDOW_WORDS = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# A text may have this share of the characters per token usual in its language, or more.
LEAST_OF_USUAL = 0.91
# The script's usual value counts as much as so many texts of the language.
SCRIPT_WEIGHT = 25

# Scripts by the lead bytes of their letters in UTF-8, first and last.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)],
    "greek": [(0xCE, 0xCF)],
    "cyrillic": [(0xD0, 0xD3)],
    "hebrew": [(0xD6, 0xD7)],
    "arabic": [(0xD8, 0xDB)],
    "south asian": [(0xE0, 0xE0)],
    "east asian": [(0xE3, 0xED)],
}
# Bands by script: least characters per token, largest share of byte tokens, least
# entropy in bits, usual characters per token.  A text of few tokens cannot have much
# entropy, so that bound is a share of the entropy of all-different tokens.
BANDS = {
    "latin": (1.6, 0.10, 0.45, 2.4),
    "greek": (1.0, 0.20, 0.40, 1.4),
    "cyrillic": (1.3, 0.10, 0.45, 1.9),
    "hebrew": (0.8, 0.40, 0.35, 1.1),
    "arabic": (0.8, 0.40, 0.35, 1.1),
    "south asian": (0.3, 0.95, 0.25, 0.5),
    "east asian": (0.4, 0.80, 0.35, 0.7),
}

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SCRIPT_OF = np.full(256, len(SCRIPTS))
for _k, _ranges in enumerate(SCRIPTS.values()):
    for _low, _high in _ranges:
        _SCRIPT_OF[_low:_high + 1] = _k


@lru_cache(maxsize=2)
def tokenizer(path: str) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer of a model file, read once per Python process."""
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: does its text hold it again, and is it not the first there?"""
    key = hashes ^ mix(text.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, again = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated words of each text."""
    rows = len(offsets) - 1

    def per_text(marks):
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[offsets[1:]] - total[offsets[:-1]]

    starts, ends, text = word_bounds(data, offsets)
    windows, at = word_runs(span_hashes(data, starts, ends), text, WINDOW_WORDS)
    again, _ = _repeats(windows, text[at])
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + WINDOW_WORDS, -1)
    repeated = np.cumsum(edges)[:-1] > 0

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([offsets[1:], breaks]))
    word_marks = np.concatenate([[0], np.cumsum(~SPACES[data])])
    spoken = word_marks[line_ends] > word_marks[line_starts]
    line_starts, line_ends = line_starts[spoken], line_ends[spoken]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    _, later = _repeats(span_hashes(data, line_starts, line_ends), line_text)
    return {"n_words": np.bincount(text, minlength=rows),
            "word_chars": per_text(~SPACES[data] & _STARTS_CHARACTER[data]),
            "n_symbols": per_text(_SYMBOLS[data]),
            "n_dup_lines": np.bincount(line_text[later], minlength=rows),
            "n_repeat_words": np.bincount(text[repeated], minlength=rows)}


def main_scripts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of the script with most letters in each text; past the last without letters."""
    rows, kinds = len(offsets) - 1, len(SCRIPTS) + 1
    text = np.repeat(np.arange(rows), np.diff(offsets))
    letters = np.bincount(text * kinds + _SCRIPT_OF[data], minlength=rows * kinds)
    letters = letters.reshape(rows, kinds)[:, :-1]
    return np.where(letters.any(axis=1), letters.argmax(axis=1), len(SCRIPTS))


def tokenizer_fit(model: sentencepiece.SentencePieceProcessor, texts: list[str | None],
                  characters: np.ndarray) -> dict[str, np.ndarray]:
    """Characters per token, share of byte tokens and relative entropy of each text.

    The entropy is in bits; ``variety`` is its share of what as many different
    tokens would have.  All are 0 for a text without tokens.
    """
    encoded = model.encode([t or "" for t in texts], num_threads=1)
    counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
    tokens = np.fromiter((t for ids in encoded for t in ids), np.int64, counts.sum())
    text = np.repeat(np.arange(len(texts)), counts)
    is_byte = np.array([model.is_byte(t) for t in range(model.vocab_size())])
    _, first, times = np.unique(text * model.vocab_size() + tokens, return_index=True,
                                return_counts=True)
    size = np.maximum(counts, 1)
    spread = np.bincount(text[first], times * np.log2(times), len(texts))
    entropy = np.where(counts > 0, np.log2(size) - spread / size, 0.0)
    return {"chars_per_token": characters / size,
            "byte_share": np.bincount(text, is_byte[tokens], len(texts)) / size,
            "token_entropy": entropy,
            "variety": entropy / np.maximum(np.log2(size), 1)}


def judge_quality(docs: DataFrame, model_path: str,
                  bands: dict[str, tuple[float, float, float, float]] | None = None) -> DataFrame:
    """Statistics and verdict for each document of ``docs (doc_id, text, lang)``.

    Returns doc_id; n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that repeat an earlier line), n_repeat_words
    (words in eight-word windows found twice or more); base_failed (under 20 words,
    or over 30 percent of them repeated); kept; and what ``kept`` rests on: script,
    chars_per_token, byte_share, token_entropy and variety.  ``model_path`` is a
    SentencePiece file that every worker can read; ``bands`` replaces those of
    single scripts.  A very long text is tokenized by itself.  Null, empty and blank texts have no words and fail; a null
    ``lang`` is judged by what is usual in the script.  Repeated rows and rows without an id stay;
    other columns are ignored.
    """
    scripts = [*SCRIPTS, "none"]
    limits = np.array([(BANDS | (bands or {})).get(s, (0.0, 1.0, 0.0, 0.0)) for s in scripts])

    def measure(batch):
        for first, end, data, offsets in text_slices(batch.column("text")):
            found = text_statistics(data, offsets)
            characters = np.concatenate([[0], np.cumsum(_STARTS_CHARACTER[data])])
            found |= tokenizer_fit(tokenizer(model_path),
                                   batch.column("text").slice(first, end - first).to_pylist(),
                                   characters[offsets[1:]] - characters[offsets[:-1]])
            script = main_scripts(data, offsets)
            least_chars, most_bytes, least_variety, usual = limits[script].T
            yield found | {
                "doc_id": batch.column("doc_id").slice(first, end - first),
                "lang": batch.column("lang").slice(first, end - first),
                "base_failed": (found["n_words"] < FEWEST_WORDS) | (
                    100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"]),
                "in_band": (found["chars_per_token"] >= least_chars)
                & (found["byte_share"] <= most_bytes) & (found["variety"] >= least_variety),
                "script": pa.array([scripts[k] for k in script]), "script_usual": usual}

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = cut_lineage(map_batches(
        docs.select("doc_id", "text", "lang"), measure,
        f"doc_id {kind}, lang string, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, base_failed boolean, in_band boolean, "
        "script string, script_usual double, chars_per_token double, byte_share double, token_entropy double, "
        "variety double"), "quality")
    usual = (measured.filter("NOT base_failed").groupBy("lang")
             .agg(F.percentile_approx("chars_per_token", 0.5).alias("usual"),
                  F.count("*").alias("texts")))
    # Written first, so that Spark knows its size and broadcasts it if it is small.
    usual = cut_lineage(usual, "languages")
    texts = F.coalesce("texts", F.lit(0))
    expected = (texts * F.coalesce("usual", F.lit(0.0)) + SCRIPT_WEIGHT * F.col("script_usual")
                ) / (texts + SCRIPT_WEIGHT)
    near = F.col("chars_per_token") >= LEAST_OF_USUAL * expected
    return measured.join(usual, "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("in_band") & near).alias("kept"),
        "script", "chars_per_token", "byte_share", "token_entropy", "variety")


def run_judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document of the table.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
