"""Whitening against NumPy's eigendecomposition on small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cohortmine.llm import whitening
from cohortmine.llm.whitening import Spectrum, add_rank_one, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def scatter(xs: np.ndarray) -> np.ndarray:
    centred = xs - xs.mean(0)
    return centred.T @ centred


def check(values: np.ndarray, vectors: np.ndarray, want: np.ndarray) -> None:
    size = max(1.0, np.abs(want).max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, want, atol=1e-12 * size)
    assert np.allclose(values, np.linalg.eigvalsh(want), atol=1e-12 * size)


def test_rank_one_updates_follow_the_matrix():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 20):
        values, vectors, want = np.zeros(size), np.eye(size), np.zeros((size, size))
        terms = [rng.normal(size=size) * 10.0 ** rng.integers(-6, 6) for _ in range(12)]
        # Repeated, zero and axis-parallel terms leave equal eigenvalues to deflate.
        terms += [terms[0], np.zeros(size), np.eye(size)[0], np.eye(size)[-1], np.ones(size)]
        for term in terms:
            values, vectors = add_rank_one(values, vectors, term)
            want += np.outer(term, term)
            check(values, vectors, want)


def test_spectra_merge_as_their_vectors_do():
    rng = np.random.default_rng(4)
    xs = rng.integers(-300, 300, (500, 12))
    xs[:, 3] = 7  # a dimension without variance
    parts = [xs[:1], xs[1:9], xs[9:200], xs[200:]]
    total = Spectrum.empty(12)
    for part in parts:
        spectrum = Spectrum.empty(12)
        for k in range(0, len(part), 50):
            spectrum.add(part[k:k + 50])
        total.merge(Spectrum.unpack(spectrum.pack(), 12))
    assert total.n == 500 and (total.sums == xs.sum(0)).all()
    check(total.values, total.vectors, scatter(xs))


def odd_rows() -> list[tuple]:
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(90, 6)) * [3, 2, 1, .5, .1, 0]).astype(np.float32)
    rows = [(k, [float(v) for v in x]) for k, x in enumerate(good)]
    rows += [(1000 + k, rows[0][1]) for k in range(60)] + [rows[1], rows[1], (None, rows[2][1])]
    nan, inf = float("nan"), float("inf")
    return rows + [(200, None), (201, []), (202, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (203, [nan] * 6),
                   (204, [inf] + [0.0] * 5), (205, [1.0, 2.0])]


@pytest.mark.parametrize("fan_in", [whitening.FAN_IN, 2])
def test_whitened_vectors_match_numpy(spark, monkeypatch, fan_in):
    monkeypatch.setattr(whitening, "FAN_IN", fan_in)
    rows = odd_rows()
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    found = whiten(table).collect()
    usable = [(k, np.floor(256 * np.array(v, np.float32).astype(float))) for k, v in rows
              if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    assert len(found) == 4 * len(usable)
    fit = np.unique([x for _, x in usable], axis=0)
    values, vectors = np.linalg.eigh(scatter(fit) / len(fit))
    for row in found:
        k = -row["component"]
        want = (np.array(row["x"]) - fit.mean(0)) @ vectors[:, k] / np.sqrt(values[k])
        assert abs(row["whitened"]) == pytest.approx(abs(want), rel=1e-9, abs=1e-10)
        assert row["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-10)
        assert row["n"] == len(fit) and row["sums"] == list(fit.sum(0))
        assert row["identity_error"] < 1e-10
    signs = {row["component"]: [] for row in found}
    for row in found:
        want = (np.array(row["x"]) - fit.mean(0)) @ vectors[:, -row["component"]]
        signs[row["component"]].append(np.sign(want * row["whitened"]))
    assert all(len(set(s)) == 1 for s in signs.values())


def test_tables_without_variance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whiten(empty).count() == 0
    same = spark.createDataFrame([(k, [1.0, 2.0], "", 0) for k in range(3)], SCHEMA)
    found = whiten(same).collect()
    assert len(found) == 6
    assert {(r["whitened"], r["explained"], r["identity_error"], r["n"]) for r in found} == {
        (None, None, None, 1)}
    line = spark.createDataFrame([(k, [float(k), 1.0], "", 0) for k in range(3)], SCHEMA)
    by_component = {r["component"]: r for r in whiten(line).collect()}
    assert by_component[1]["explained"] == 1 and by_component[2]["whitened"] is None


def test_deviation_is_exact(spark, scratch):
    folder = f"{scratch}/embeddings-{np.random.default_rng().integers(1 << 40)}"
    spark.createDataFrame([(*r, "", 0) for r in odd_rows()], SCHEMA).write.parquet(
        f"{folder}/embeddings.parquet")
    found = whitening.run_whiten_embeddings(spark, folder).collect()
    xs = {r["vec_id"]: r["x"] for r in whiten(spark.read.parquet(
        f"{folder}/embeddings.parquet")).collect()}
    fit = np.unique(list(xs.values()), axis=0)
    for row in found:
        gap = len(fit) * np.array(xs[row["vec_id"]]) - fit.sum(0)
        assert row["deviation"] == int((gap * gap).sum())
