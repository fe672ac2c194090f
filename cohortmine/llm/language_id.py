"""Language identification with error-correcting output codes.

Every language gets a codeword.  One binary classifier per bit, a logistic
regression on hashed character n-grams, predicts that bit; a text gets the language
whose codeword costs least under the predicted margins, each bit weighing as much
as it proved reliable in training.  A few wrong bits do no harm, because the
codewords differ in many.  A text far from every codeword is in none of the languages.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmine.llm.held_out import is_held_out
from cohortmine.llm.text_arrays import map_batches, text_slices
from cohortmine.session import LineageScope, cut_lineage

# The classifiers start from this many different texts of each language, at most, and go on
# with all labelled texts: so many passes at most, and fewer once a pass gains little.
SAMPLE_PER_LANGUAGE = 1000
PASSES = 8
LEAST_GAIN = 0.01
# The sums of a pass are added up in so many tasks before they are collected.
SUMMING_TASKS = 16
WEIGHT_DECAY = 1e-5
FEATURES = 4096
UNKNOWN = "und"
# Decisions whose best two languages are closer than this are flagged ambiguous.
AMBIGUOUS_MARGIN = 0.2
# A text may lie twice as far from its codeword as 99 percent of the labelled texts
# with as many different grams, and this much more.  Knowing nothing is a distance of 0.69.
DISTANCE_ROOM = 0.15
# Bounds where no labelled text is left to measure distances on: levels of evidence, and the
# largest distance at each.  Longer texts must come closer.
UNMEASURED_BOUNDS = [3, 7], [0.69, 0.35]
# Labelled texts are also measured by beginnings of so many characters.
BEGINNINGS = tuple(2 ** k for k in range(2, 12))
# Texts are compared with codewords in slices of this many bytes.
COMPARED_BYTES = 1 << 16


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 bits per language, far apart from each other.

    Up to five languages get every distinct split into two sides; more get the
    best spread of several random codes.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = [s for s in product((1.0, -1.0), repeat=languages) if s[0] > 0 and min(s) < 0]
        return np.array(splits).T
    rng, bits = np.random.default_rng(7), int(np.ceil(10 * np.log2(languages)))
    codes = [rng.choice((1.0, -1.0), (languages, bits)) for _ in range(200)]
    codes = [c for c in codes if (abs(c.sum(axis=0)) < languages).all()] or codes

    def apart(code):
        return (bits - code @ code.T + 2 * bits * np.eye(languages)).min()

    return max(codes, key=apart)


def gram_profile(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed three-byte grams in each text."""
    rows = len(offsets) - 1
    padded = np.concatenate([data, np.full(2, 32, np.uint8)]).astype(np.uint32)
    upper = (padded >= 65) & (padded <= 90)
    padded[upper] += 32
    gram = padded[:-2] | (padded[1:-1] << 8) | (padded[2:] << 16)
    gram = (gram * np.uint32(2654435761)) >> np.uint32(32 - 12)
    text = np.repeat(np.arange(rows), np.diff(offsets))
    counts = np.bincount(text * FEATURES + gram, minlength=rows * FEATURES)
    counts = counts.reshape(rows, FEATURES).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


class CodeClassifier:
    """One logistic regression per code bit, and the decoding of their margins."""

    def __init__(self, profiles: np.ndarray, labels: list[str], steps: int = 300):
        self.languages = sorted(set(labels))
        self.code = codewords(len(self.languages))
        row = np.searchsorted(self.languages, labels)
        target = self.code[row].astype(np.float32)
        share = np.bincount(row, minlength=len(self.languages))[row]
        weight = (len(row) / (len(self.languages) * share)).astype(np.float32)[:, None]
        self.weights = np.zeros((profiles.shape[1], self.code.shape[1]), np.float32)
        self.bias = np.zeros(self.code.shape[1], np.float32)
        if len(self.languages) > 1:
            speed, rate = np.zeros_like(self.weights), 20.0
            for _ in range(steps):
                margin = target * (profiles @ self.weights + self.bias)
                pull = weight * target / (1 + np.exp(np.clip(margin, -30, 30)))
                speed = 0.9 * speed + profiles.T @ pull / len(row) - WEIGHT_DECAY * self.weights
                self.weights += rate * speed
                self.bias += pull.mean(axis=0)
        self.learned = len(row)
        self.weigh_bits((target * (profiles @ self.weights + self.bias) > 0).mean(axis=0))

    def weigh_bits(self, right: np.ndarray) -> None:
        """Trust each bit by the share of texts that have it right."""
        self.trust = np.log((right + 0.01) / (1.01 - right)).clip(0.01)

    def losses(self, profiles: np.ndarray) -> np.ndarray:
        """Cost of each language's codeword under the margins of each text."""
        margin = np.clip(profiles @ self.weights + self.bias, -30, 30)
        return (np.log1p(np.exp(-margin[:, None, :] * self.code)) * self.trust).sum(axis=2)

    def distance(self, profiles: np.ndarray) -> np.ndarray:
        """Mean cost per bit of the nearest codeword."""
        return self.losses(profiles).min(axis=1) / self.trust.sum()

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its share of belief, and whether the runner-up is close."""
        loss = self.losses(profiles)
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        belief /= belief.sum(axis=1, keepdims=True)
        best = belief.argmax(axis=1)
        top = np.sort(belief, axis=1)
        close = top[:, -1] - (top[:, -2] if top.shape[1] > 1 else 0) < AMBIGUOUS_MARGIN
        return np.array(self.languages, object)[best], top[:, -1].astype(float), close


def labelled_texts(docs: DataFrame) -> DataFrame:
    """All rows (lang, text, hash) with a language and a letter that are not held out."""
    return (docs.filter(~is_held_out()).filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
            .select("lang", "text", F.xxhash64("text").alias("hash")))


def labelled_sample(docs: DataFrame) -> DataFrame:
    """A bounded sample (lang, text) of the rows of ``docs`` that are not held out.

    Takes the ``SAMPLE_PER_LANGUAGE`` texts of smallest hash for each value of ``lang``, or
    all where there are fewer.  Copies of a text count once, however many there are.
    Empty when no row has both a text and a language.
    """
    rows = labelled_texts(docs)
    # Picked by hash alone, so that texts themselves are only moved once they are few.
    first = Window.partitionBy("lang").orderBy("hash")
    picked = (rows.select("lang", "hash").distinct()
              .withColumn("place", F.row_number().over(first))
              .filter(F.col("place") <= SAMPLE_PER_LANGUAGE).drop("place"))
    return (rows.join(F.broadcast(cut_lineage(picked, "sample")), ["lang", "hash"])
            .groupBy("lang", "hash").agg(F.first("text").alias("text")).select("lang", "text"))


def fit_classifier(sample: DataFrame) -> CodeClassifier | None:
    """Learn from all rows of ``sample (lang, text)``; None when there are none."""

    def profile(batch):
        for first, end, data, offsets in text_slices(batch.column("text")):
            profiles = gram_profile(data, offsets)
            yield {"lang": batch.column("lang").slice(first, end - first),
                   "profile": [p.astype(np.float16).tobytes() for p in profiles]}

    found = map_batches(sample, profile, "lang string, profile binary").collect()
    if not found:
        return None
    labels, profiles = [r["lang"] for r in found], np.empty((len(found), FEATURES), np.float32)
    for profile, row in zip(profiles, found):
        profile[:] = np.frombuffer(row["profile"], np.float16)
    del found, row  # the bytes would stay in memory during the fit
    return CodeClassifier(profiles, labels)


def descend(evaluate: Callable, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower a smooth function from ``point`` on by limited-memory BFGS steps.

    ``evaluate`` returns value, gradient and anything else that is wanted of the last
    point; it is called ``PASSES`` times at most.
    """
    value, slope, extra = evaluate(point)
    moves, rate = [], 20.0
    for _ in range(PASSES - 1):
        step, parts = -slope, []
        for move, change in reversed(moves):
            parts.append((move * step).sum() / (move * change).sum())
            step = step - parts[-1] * change
        step = step * rate
        for (move, change), part in zip(moves, reversed(parts)):
            step = step + move * (part - (change * step).sum() / (move * change).sum())
        new_value, new_slope, new_extra = evaluate(point + step)
        if not new_value < value:
            moves, rate = [], rate / 8
            continue
        change, gain = new_slope - slope, (value - new_value) / value
        if (step * change).sum() > 0:
            moves.append((step, change))
            rate = (step * change).sum() / (change ** 2).sum()
        point, value, slope, extra = point + step, new_value, new_slope, new_extra
        if gain < LEAST_GAIN and len(moves) > 2:  # the first steps are short
            break
    return point, extra


def fit_to_all(texts: DataFrame, classifier: CodeClassifier | None) -> CodeClassifier | None:
    """Go on learning from all rows of ``texts (lang, text, hash)``; copies count as one text.

    Each pass over the texts sums loss and gradient in Spark.  A classifier that has
    already learned from all of them stays as it is.  Copies of the texts that the passes
    read are deleted at the end.
    """
    if classifier is None or len(classifier.languages) < 2:
        return classifier
    with LineageScope(texts.sparkSession) as scope:
        return _pass_over_all(texts, classifier, scope.cut)


def _pass_over_all(texts: DataFrame, classifier: CodeClassifier,
                   cut: Callable[[DataFrame, str], DataFrame]) -> CodeClassifier:
    """The passes of ``fit_to_all``; ``cut`` stores what they read."""
    found = cut(texts.groupBy("lang", "hash").agg(F.count("*").alias("copies")), "hashes")
    sizes = {r["lang"]: r["count"] for r in found.groupBy("lang").count().collect()}
    if sum(sizes.values()) == classifier.learned:
        return classifier
    languages, code = classifier.languages, classifier.code
    share = np.array([1 / (len(languages) * sizes[name]) for name in languages])
    copies = cut(found.filter("copies > 1"), "copies")
    rows = cut(texts.filter(F.col("lang").isin(languages))
               .join(copies, ["lang", "hash"], "left")
               .select("lang", "text", F.coalesce("copies", F.lit(1)).alias("copies")),
               "labelled-texts").withColumn("task", F.spark_partition_id())
    shape = FEATURES + 3, code.shape[1]

    def evaluate(point):
        weights, bias = point[:-1].astype(np.float32), point[-1].astype(np.float32)

        def measure(batches):
            total, task = np.zeros(shape), None
            for batch in batches:
                row = np.searchsorted(languages, batch.column("lang").to_pylist())
                weight = share[row] / batch.column("copies").to_numpy()
                for first, end, data, offsets in text_slices(batch.column("text"), COMPARED_BYTES):
                    profiles, target = gram_profile(data, offsets), code[row[first:end]]
                    margin = np.clip(target * (profiles @ weights + bias), -30, 30)
                    part = weight[first:end, None]
                    pull = part * target / (1 + np.exp(margin))
                    total[:FEATURES] += profiles.T @ pull.astype(np.float32)
                    total[FEATURES:] += [pull.sum(axis=0), (part * np.log1p(np.exp(-margin))).sum(
                        axis=0), (part * (margin > 0)).sum(axis=0)]
                task = batch.column("task")[0].as_py() if len(batch) else task
            if task is not None:
                yield pa.RecordBatch.from_pydict(
                    {"task": pa.array([task], pa.int32()), "sums": [total.tobytes()]})

        def add(batches):
            total, task = np.zeros(shape), None
            for batch in batches:
                for task, sums in zip(*(batch.column(n).to_pylist() for n in ("task", "sums"))):
                    total += np.frombuffer(sums).reshape(shape)
            if task is not None:
                yield pa.RecordBatch.from_pydict(
                    {"task": pa.array([task], pa.int32()), "sums": [total.tobytes()]})

        # Added in a fixed order, so that reruns agree.
        parts = (rows.mapInArrow(measure, "task int, sums binary")
                 .repartition(SUMMING_TASKS, "task").sortWithinPartitions("task")
                 .mapInArrow(add, "task int, sums binary").collect())
        total = sum(np.frombuffer(r["sums"]).reshape(shape)
                    for r in sorted(parts, key=lambda r: r["task"]))
        slope = -total[:FEATURES + 1]
        slope[:-1] += WEIGHT_DECAY * point[:-1]
        return total[-2].sum() + WEIGHT_DECAY / 2 * (point[:-1] ** 2).sum(), slope, total[-1]

    point, right = descend(evaluate, np.vstack([classifier.weights, classifier.bias]).astype(float))
    classifier.weights, classifier.bias = (x.astype(np.float32) for x in (point[:-1], point[-1]))
    classifier.weigh_bits(right)
    classifier.learned = sum(sizes.values())
    return classifier


def train_language_classifier(docs: DataFrame) -> CodeClassifier | None:
    """Learn from all labelled texts; None when no row has both a text and a language."""
    return fit_to_all(labelled_texts(docs), fit_classifier(labelled_sample(docs)))


def identify_languages(docs: DataFrame, classifier: CodeClassifier | None) -> DataFrame:
    """Predicted language of each document, from its text alone.

    Returns doc_id, held_out, lang_pred, score and ambiguous.  A null text or one
    without a letter is ``und`` with score 0, as is every text when there was
    nothing to learn from.  Repeated rows and rows without an id stay; other
    columns are ignored.
    """
    texts = docs.select("doc_id", is_held_out().alias("held_out"), F.coalesce(
        F.col("text").rlike("\\p{L}"), F.lit(False)).alias("letters"), "text")

    def predict(batch):
        letters = batch.column("letters").to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_slices(batch.column("text")):
            rows, known = end - first, letters[first:end]
            language = np.full(rows, UNKNOWN, object)
            score, close = np.zeros(rows), np.ones(rows, bool)
            if classifier is not None:
                best, belief, near = classifier.decode(gram_profile(data, offsets))
                language[known], score[known], close[known] = (
                    x[known] for x in (best, belief, near))
            yield {"doc_id": batch.column("doc_id").slice(first, rows),
                   "held_out": batch.column("held_out").slice(first, rows),
                   "lang_pred": language, "score": score, "ambiguous": close}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(texts, predict, f"doc_id {kind}, held_out boolean, lang_pred string, "
                                       "score double, ambiguous boolean")


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document of the table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_languages(docs, train_language_classifier(docs))


def _evidence(profiles: np.ndarray) -> np.ndarray:
    """How much a text has to judge by: the binary logarithm of its different grams."""
    return np.log2(np.maximum((profiles > 0).sum(axis=1), 1))


def distance_bounds(texts: DataFrame, classifier: CodeClassifier) -> tuple[list, list]:
    """Largest distance that a text may have from its codeword, by its evidence.

    Measured on all of ``texts (text, hash)``, labelled texts that the classifier has not
    learned from, and on their beginnings, because short texts lie farther away.  Copies
    count as one text.  Returns levels of evidence and their bounds.
    """

    def measure(batch):
        for first, end, data, offsets in text_slices(batch.column("text"), COMPARED_BYTES):
            profiles = gram_profile(data, offsets)
            yield {"hash": batch.column("hash").slice(first, end - first),
                   "part": batch.column("part").slice(first, end - first),
                   "level": np.floor(_evidence(profiles)).astype(np.int64),
                   "distance": classifier.distance(profiles).astype(float)}

    texts = texts.select("hash", F.posexplode(F.array("text", *(
        F.substring("text", 1, n) for n in BEGINNINGS))).alias("part", "text"))
    found = (map_batches(texts, measure, "hash long, part int, level long, distance double")
             .dropDuplicates(["hash", "part"]).groupBy("level")
             .agg(F.percentile_approx("distance", 0.99).alias("usual")).orderBy("level").collect())
    return [r["level"] for r in found], [2 * r["usual"] + DISTANCE_ROOM for r in found]


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts in which no language can be told.

    Those are texts without a letter, and texts farther from every codeword than
    labelled texts of the same evidence: noise, languages that no label names, and
    texts between two languages.  A text of a few letters stays, as labelled ones of
    that size are no clearer.  With a single label there is nothing to tell apart,
    and every text with a letter stays.  Where too few texts are labelled to measure any,
    fixed bounds hold.
    """
    docs = docs.filter(F.col("text").rlike("\\p{L}"))
    texts = labelled_texts(docs)
    measured = F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(4)) == 0
    classifier = fit_to_all(texts.filter(~measured),
                            fit_classifier(labelled_sample(docs).filter(~measured)))
    if classifier is None or len(classifier.languages) < 2:
        return docs
    levels, bounds = distance_bounds(texts.filter(measured), classifier)
    if not levels:
        levels, bounds = UNMEASURED_BOUNDS

    def keep(batches):
        for batch in batches:
            near = [np.empty(0, bool)]
            for _, _, data, offsets in text_slices(batch.column("text"), COMPARED_BYTES):
                profiles = gram_profile(data, offsets)
                near.append(classifier.distance(profiles)
                            <= np.interp(_evidence(profiles), levels, bounds))
            yield batch.filter(pa.array(np.concatenate(near)))

    return docs.mapInArrow(keep, docs.schema)
