"""Typical profiles of baskets: a mixture of groups that hold each item independently.

Equal baskets count as one row.  Every step of the fit goes once over those rows in Spark,
for all starting points together, and returns sums per profile and item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import positions_in
from cohortmine.session import cut_lineage

# Starting points that are tried, and the steps after which only the best one goes on.
STARTS = 24
TRIAL_STEPS = 10
# The fit ends once no share or probability moves by more than this in a step.
PRECISION = 4e-4
# Probabilities of 0 and 1 have no logarithm; they count as this far from it.
NEARLY_NONE = 1e-12


@dataclass(frozen=True)
class Profiles:
    """Fitted profiles by falling share: ``probabilities[k, i]`` belongs to ``items[i]``."""

    items: list[str]
    shares: np.ndarray
    probabilities: np.ndarray

    def rows(self) -> list[tuple[int, float, str, float]]:
        """(profile, share, item, probability), profiles numbered from 1."""
        return [(k + 1, float(share), item, float(p))
                for k, share in enumerate(self.shares)
                for item, p in zip(self.items, self.probabilities[k])]

    def most_likely(self, basket: Column) -> Column:
        """Number of the profile that a basket most likely belongs to; ties go to the first."""
        held = positions_in(basket, self.items)
        scores = F.transform(
            F.lit(_log_terms(self.shares, self.probabilities).tolist()),
            lambda terms: F.aggregate(held, F.element_at(terms, -1),
                                      lambda total, k: total + F.get(terms, k)))
        return F.array_position(scores, F.array_max(scores)).cast("int")


def _log_terms(shares: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """What each held item, and last the profile itself, adds to a basket's log-likelihood."""
    p = np.clip(probabilities, NEARLY_NONE, 1 - NEARLY_NONE)
    itself = np.log(np.maximum(shares, NEARLY_NONE)) + np.log1p(-p).sum(axis=-1)
    return np.concatenate([np.log(p) - np.log1p(-p), itself[..., None]], axis=-1)


def fit_profiles(baskets: DataFrame, k: int = 5, seed: int = 0) -> Profiles:
    """Fit ``k`` profiles to the ``items`` of ``baskets`` by maximum likelihood.

    A basket belongs to a profile with its share as probability and then holds each item
    with the profile's probability for it.  The likelihood has many local maxima, so the
    fit starts from several points, each of which leans its profiles towards common items,
    and follows the one that is best after some steps.  Without baskets there are no items
    and all shares are 0.
    """
    counts = cut_lineage(baskets.groupBy("items").agg(F.count(F.lit(1)).alias("baskets")),
                         "distinct-baskets")
    common = (counts.select(F.explode("items").alias("item"), "baskets")
              .groupBy("item").agg(F.sum("baskets").alias("baskets")).orderBy("item").collect())
    items = [row.item for row in common]
    if not items:
        return Profiles([], np.zeros(k), np.zeros((k, 0)))
    total = counts.agg(F.sum("baskets")).first()[0]
    numbered = cut_lineage(counts.select(positions_in("items", items).alias("held"), "baskets"),
                           "numbered-baskets")

    overall = np.array([float(row.baskets) for row in common])
    rng = np.random.default_rng(seed)
    centres = np.array([rng.choice(len(items), k, len(items) < k, overall / overall.sum())
                        for _ in range(STARTS)])
    # Some profiles start close to their item, others close to the average basket.
    closeness = rng.random((STARTS, k, 1))
    average = overall / total * rng.uniform(0.5, 1.5, (STARTS, k, len(items)))
    probabilities = (1 - closeness) * average + closeness * np.eye(len(items))[centres]
    shares = np.full((STARTS, k), 1 / k)
    step = 0
    while True:
        sums, fits = _weigh(numbered, _log_terms(shares, probabilities))
        before = np.concatenate([shares[..., None], probabilities], axis=-1)
        shares = sums[..., -1] / total
        probabilities = sums[..., :-1] / np.maximum(sums[..., -1:], NEARLY_NONE)
        step += 1
        if step == TRIAL_STEPS:
            best = [int(np.argmax(fits))]
            shares, probabilities = shares[best], probabilities[best]
        elif step > TRIAL_STEPS:
            after = np.concatenate([shares[..., None], probabilities], axis=-1)
            if np.abs(after - before).max() < PRECISION:
                order = np.argsort(-shares[0], kind="stable")
                return Profiles(items, shares[0][order], probabilities[0][order])


def _weigh(numbered: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Baskets per start, profile and item by membership, and the log-likelihood per start.

    The last item stands for the whole profile.
    """
    starts, k, width = terms.shape

    def add_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, fits = np.zeros((starts * k, width)), np.zeros(starts)
        for batch in batches:
            held = np.zeros((len(batch), width))
            held[np.repeat(np.arange(len(batch)), batch["held"].str.len()),
                 np.concatenate(batch["held"].to_list())] = 1
            held[:, -1] = 1
            joint = (held @ terms.reshape(-1, width).T).reshape(-1, starts, k)
            top = joint.max(axis=2, keepdims=True)
            likely = np.exp(joint - top)
            mass = likely.sum(axis=2, keepdims=True)
            n = batch["baskets"].to_numpy(dtype=float)
            fits += n @ (np.log(mass) + top)[:, :, 0]
            sums += (likely / mass * n[:, None, None]).reshape(len(batch), -1).T @ held
        values = np.concatenate([sums.ravel(), fits])
        yield pd.DataFrame({"slot": np.arange(len(values)), "value": values})

    added = (numbered.mapInPandas(add_up, "slot int, value double")
             .groupBy("slot").agg(F.sum("value").alias("value")).toPandas())
    values = np.zeros(starts * k * width + starts)
    values[added["slot"]] = added["value"]
    return values[:-starts].reshape(starts, k, width), values[-starts:]
