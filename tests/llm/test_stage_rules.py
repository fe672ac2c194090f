"""Verdicts that must not depend on the table around a text, and awkward rows in the stages.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from cohortmine.llm import decontamination, language_id, quality_rules

FILLER = ("the", "water", "people", "river", "house", "small", "morning", "after", "between",
          "market", "letter", "under", "story", "window", "never", "people", "garden", "follow")


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(FILLER, k=words)) + f" {rng.random()}"


def test_quality_verdict_does_not_depend_on_table_size(spark):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], quality_rules.TOKENIZER)
    noise = " ".join("".join(rng.choices("qxzjkvwpbg", k=5)) for _ in range(60))
    good = prose(rng, 200)
    for others in (0, 10, 49, 50, 300):
        rows = [(-1, noise, "en"), (-2, good, "en")] + [
            (k, prose(rng, 60), "en") for k in range(others)]
        table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(table, path).collect()}
        assert (kept[-1], kept[-2]) == (False, True), others


def test_common_copies_fill_no_language_sample(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_PER_LANGUAGE", 20)
    rows = [(k, f"one text {k % 3000 if k < 3000 else 0}", "aa") for k in range(6000)]
    rows += [(k, f"other text {k}", "bb") for k in range(12)] + [(None, None, "aa"), (5, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    sample = language_id.labelled_sample(table).collect()
    assert len(set(sample)) == len(sample)
    counts = Counter(r["lang"] for r in sample)
    assert counts["aa"] == 20 and 5 < counts["bb"] <= 12


def test_languages_are_learned_from_all_labelled_texts(spark, monkeypatch):
    # Languages are made up; the second half of their words is rare, so few texts miss it.
    rng = random.Random(4)
    words = {"aa": ("bado kiru melo tasi", "vumo pelu"), "bb": ("xoth grun welz pfad", "zwig knur")}
    rows = [(k, " ".join(rng.choices(words[lang][k % 40 < 4].split(), k=12)), lang)
            for k, lang in enumerate(["aa", "bb"] * 1000)]
    table = spark.createDataFrame(rows + rows[:1] * 500, "doc_id long, text string, lang string")
    texts = language_id.labelled_texts(table)
    monkeypatch.setattr(language_id, "SAMPLE_PER_LANGUAGE", 3)
    model = language_id.train_language_classifier(table)
    assert model.learned == texts.select("lang", "hash").distinct().count() > 1000
    found = language_id.identify_languages(table, model).collect()
    truth = {r[0]: r[2] for r in rows}
    assert sum(r["lang_pred"] != truth[r["doc_id"]] for r in found) == 0
    measured = []
    bounds = language_id.distance_bounds
    monkeypatch.setattr(language_id, "distance_bounds", lambda texts, model: measured.append(
        texts.select("hash").distinct().count()) or bounds(texts, model))
    assert language_id.keep_identified(table).count() == table.count()
    assert measured[0] > 200


def test_noise_goes_also_where_no_label_is_left_to_measure(spark, monkeypatch):
    rng = random.Random(2)
    words = {"aa": "bado kiru melo tasi", "bb": "xoth grun welz pfad", "cc": "eaux lien quelle ais",
             "dd": "thing wough tion sheer"}
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=40)), lang)
            for k, lang in enumerate([*words] * 20)]
    noise = [(1000 + k, " ".join("".join(rng.choices("0123456789yvjq", k=6)) for _ in range(40)), None)
             for k in range(20)]
    table = spark.createDataFrame(rows + noise, "doc_id long, text string, lang string")
    monkeypatch.setattr(language_id, "distance_bounds", lambda *args: ([], []))
    kept = {r["doc_id"] for r in language_id.keep_identified(table).collect()}
    assert kept >= {r[0] for r in rows} and len(kept) <= len(rows) + 5


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 150])
def test_rows_are_judged_by_their_own_text(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    items = [(k, " ".join(f"w{rng.randrange(999)}" for _ in range(12))) for k in range(9)]
    clean = [prose(rng, 50), "", None, "short text"]
    leaked = [f"{clean[0]} {text} {clean[0]}" for _, text in items]
    rows = ([(None, t) for t in clean + leaked[:3]] + [(7, clean[0]), (7, leaked[4]), (7, leaked[4])]
            + [(10 + k, t) for k, t in enumerate(leaked)])
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, first string")
    table = spark.createDataFrame([*items, items[0], (99, items[0][1]), (None, clean[0]), (50, None)],
                                  "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, table)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(None, t, "x") for t in clean] + [(7, clean[0], "x")], key=str)
    found = Counter((r["doc_id"], r["item_id"]) for r in
                    decontamination.find_leaked_items(docs, table).collect())
    want = Counter({(10 + k, k): 1 for k in range(9)}) + Counter({(7, 4): 2})
    want[10, 0], want[10, 99] = 2, 1
    assert found == want
