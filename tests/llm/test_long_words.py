"""Token counts of very long words, which are made up, against the tokenizer library."""

from __future__ import annotations

import os
import random
import time

import pytest
from tokenizers import Tokenizer

from cohortmine.llm import token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)


def long_words(size: int) -> list[str]:
    rng = random.Random(6)
    return ["a" * size, "ab" * (size // 2), "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size)),
            "".join(rng.choices(["the", "ing", "ation", "é", "漢"], k=size // 3)), "=" * size,
            "".join(rng.choices("0123456789", k=size)), " " * size]


@pytest.mark.parametrize("size, longest", [(9000, None), (300, 1), (41, 1)])
def test_long_words_equal_the_library(monkeypatch, path, size, longest):
    if longest:
        monkeypatch.setattr(token_counts, "LONG_WORD", longest)
    library, counter = Tokenizer.from_file(path), token_counts.MergeCounter(path)
    texts = long_words(size)
    assert counter.count(texts + texts) == 2 * [
        len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert not any(len(word.encode()) > token_counts.LONG_WORD for word in counter.known)


def test_a_million_letters_take_seconds(path):
    word = "".join(random.Random(7).choices("etaoinshrdlucm", k=1_000_000))
    counter = token_counts.MergeCounter(path)
    began = time.monotonic()
    found = counter.count([word])
    assert time.monotonic() - began < 30
    assert found == [len(Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids)]
