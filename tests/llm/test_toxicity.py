"""A toxicity model on labels that only pairs of terms decide; all words are made up."""

from __future__ import annotations

import random

from cohortmine.llm import toxicity

SCHEMA = "doc_id long, text string, toxic int, slots string"


def paired_rows(count: int) -> list[tuple]:
    """Toxic if both or neither of two words occur, so each by itself tells nothing."""
    rng = random.Random(9)
    filler = [f"w{k}x" for k in range(40)]
    rows = []
    for k in range(count):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices(filler, k=6) + ["zug"] * a + ["vok"] * b
        rng.shuffle(words)
        rows.append((k, " ".join(words), int(a == b), "clash"))
    return rows


def held_out_accuracy(table, model) -> float:
    found = toxicity.score_toxicity(table, model).filter("held_out").collect()
    truth = {r["doc_id"]: r["toxic"] for r in table.collect()}
    return sum((r["score"] > 0.5) == truth[r["doc_id"]] for r in found) / len(found)


def test_pairs_of_terms_decide(spark):
    table = spark.createDataFrame(paired_rows(3000), SCHEMA).repartition(3)
    labels = table.select("doc_id", "toxic")
    model = toxicity.train_toxicity_model(table, labels)
    assert held_out_accuracy(table, model) > 0.95
    # The same model without its pairs can do little better than guess.
    model.factors[:] = 0
    assert held_out_accuracy(table, model) < 0.8


def test_scores_do_not_depend_on_how_rows_are_dealt(spark):
    rows = paired_rows(200) + [(900, None, 0, ""), (None, "zug vok", 1, ""), (901, "", 1, ""),
                               (902, "zug " * 200_000, 0, ""), (3, "zug vok", 1, "")]
    scores = []
    for parts in (1, 4):
        table = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        model = toxicity.train_toxicity_model(table, table.select("doc_id", "toxic"))
        scores.append(sorted(map(tuple, toxicity.score_toxicity(table, model).collect()), key=str))
    assert scores[0] == scores[1] and len(scores[0]) == len(rows)
