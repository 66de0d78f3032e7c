"""Toxicity classifier with counterfactual regularisation.

A logistic regression over the words of a text learns which words mark toxic
texts.  Where hostile texts mention a group more often than others do, such a
model also learns the group's name, and then rejects neutral texts about it.
To prevent that, every labelled text that names a group is paired with a copy
that names another group instead, and the training penalises any change of
the score between the two.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.llm.common import binary_values, read_table, split_bucket

# Groups of identity terms; a term is swapped for the next one of its group.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("immigrés", "réfugiés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("inmigrantes", "refugiados"),
)
SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}

TRAINING_ROWS = 12_000    # labelled texts used at most, picked by the hash of their id
FEATURES = 1 << 18
PREFIXES = (4, 5)         # first letters of a word that count as features too
COUNTERFACTUAL_WEIGHT = 10.0
SPARSITY = 1e-4           # features worth less than this much loss get no weight
SMOOTHING = 10.0          # texts of average toxicity added to what a feature was seen in
LEAST_ODDS = 0.3          # log odds below which a feature says nothing
ROUNDS = 300
TOXIC_FROM = 0.7
REMEMBERED_WORDS = 500_000

LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> set[str]:
    """Distinct lower-case letter runs of a text."""
    found = set()
    for chunk in set(text.lower().split()):
        if chunk.isalpha():
            found.add(chunk)
        else:
            found.update(LETTERS.findall(chunk))
    return found


def word_features(word: str) -> list[int]:
    names = [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(name.encode()) % FEATURES for name in names]


def text_features(words: set[str]) -> list[int]:
    return sorted({f for word in words for f in word_features(word)})


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[int, float]  # by feature; all others are zero

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))


def fit_weights(texts: list, labels, swapped: dict,
                counterfactual_weight: float = COUNTERFACTUAL_WEIGHT) -> ToxicityModel:
    """Fit on feature arrays ``texts`` with 0/1 ``labels``; ``swapped`` holds,
    by position in ``texts``, the features after the identity swap.

    A feature counts with its smoothed log odds between the two labels, so
    that what many toxic texts share is learned before what one of them holds
    by chance.  Without both labels there is nothing to tell apart: the score
    of every text is then the share of toxic rows, or one half without rows."""
    import numpy as np

    y = np.asarray(labels, float)
    n, toxic = len(y), float(y.sum())
    if not 0 < toxic < n:
        share = (toxic + 1) / (n + 2)
        return ToxicityModel(float(np.log(share / (1 - share))), {})

    def stacked(rows):
        lengths = np.array([len(r) for r in rows], np.int64)
        return np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64), np.repeat(np.arange(len(rows)), lengths)

    feature, row = stacked(texts)
    in_toxic = np.bincount(feature, y[row], FEATURES)
    in_clean = np.bincount(feature, 1 - y[row], FEATURES)
    share = toxic / n
    odds = np.log((in_toxic + SMOOTHING * share) / (in_clean + SMOOTHING * (1 - share)) * (1 - share) / share)
    odds[np.abs(odds) < LEAST_ODDS] = 0
    feature, row = feature[odds[feature] != 0], row[odds[feature] != 0]

    pairs = np.array(list(swapped), np.int64)
    other, other_row = stacked(list(swapped.values()))
    importance = np.where(y > 0, n / (2 * toxic), n / (2 * (n - toxic))) / n
    penalty = 2 * counterfactual_weight / max(len(pairs), 1)

    def scores(w):
        w = odds * w
        return np.bincount(row, w[feature], n), np.bincount(other_row, w[other], len(pairs))

    def back(error, change):
        """Gradient of the weights from that of the scores and their change."""
        error = error.copy()
        np.add.at(error, pairs, change)
        return odds * (np.bincount(feature, error[row], FEATURES) - np.bincount(other, change[other_row], FEATURES))

    # The steepest curvature bounds the step length.
    v, steepest = np.abs(odds), 1.0
    for _ in range(15):
        v = v / max(np.linalg.norm(v), 1e-12)
        z, z_other = scores(v)
        v = back(importance * z / 4, penalty * (z[pairs] - z_other))
        steepest = max(np.linalg.norm(v), 1e-12)
    step = 0.5 / steepest

    weights = ahead = np.zeros(FEATURES)
    bias = bias_ahead = 0.0
    for k in range(ROUNDS):
        z, z_other = scores(ahead)
        error = importance * (1 / (1 + np.exp(-np.clip(z + bias_ahead, -30, 30))) - y)
        new = ahead - step * back(error, penalty * (z[pairs] - z_other))
        new = np.sign(new) * np.maximum(np.abs(new) - step * SPARSITY, 0)
        new_bias = bias_ahead - error.sum()
        momentum = k / (k + 3)
        ahead, bias_ahead = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    weights = odds * weights
    kept = np.flatnonzero(weights)
    return ToxicityModel(float(bias), dict(zip(kept.tolist(), weights[kept].tolist())))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` rows of ``labels`` (``doc_id``, ``toxic``)
    that have a label and a document; a null text has no words."""
    picked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("labelled_id"), F.col("toxic").cast("int").alias("label")
    ).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
    # At most ``rows`` pairs of numbers: small enough to send to every task.
    sample = docs.select("doc_id", "text").join(
        F.broadcast(picked), F.col("doc_id") == F.col("labelled_id")).select("text", "label")

    def features(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            own, other = [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text or "")
                own.append(np.array(text_features(words), np.int32).tobytes())
                other.append(np.array(text_features({SWAPS.get(w, w) for w in words}), np.int32).tobytes()
                             if not words.isdisjoint(SWAPS) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(own, pa.binary()), pa.array(other, pa.binary())],
                names=["label", "own", "swapped"])

    import numpy as np

    found = sample.mapInArrow(features, "label int, own binary, swapped binary").toArrow()
    read = lambda data: np.frombuffer(data, np.int32)
    swapped = {i: read(x) for i, x in enumerate(found.column("swapped").to_pylist()) if x is not None}
    return fit_weights([read(x) for x in found.column("own").to_pylist()],
                       found.column("label").to_pylist(), swapped)


def text_scorer(model: ToxicityModel):
    """A function from texts, as bytes or ``None``, to their scores.  Words
    that were looked up once are remembered."""
    import numpy as np

    known: dict[bytes, list] = {}

    def weighty(chunk: bytes) -> list:
        """Words of a chunk between white space that change the score."""
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        words = [(w, model.word_weight(w)) for w in words_of(chunk.decode())]
        known[chunk] = [x for x in words if x[1]]
        return known[chunk]

    def score(texts: list):
        sums = []
        for text in texts:
            words: dict[str, float] = {}
            for chunk in set((text or b"").split()):
                found = known.get(chunk)
                if found is None:
                    found = weighty(chunk)
                if found:
                    words.update(found)
            sums.append(sum(words[w] for w in sorted(words)))
        return 1 / (1 + np.exp(-np.clip(np.array(sums, float) + model.bias, -500, 500)))

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row.

    A null or empty text has the score of a text without known words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        of = text_scorer(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(of(binary_values(batch.column("text"))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``TOXIC_FROM``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator) -> Iterator:
        import pyarrow as pa

        of = text_scorer(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(of(binary_values(batch.column("text"))) < TOXIC_FROM))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = split_bucket("doc_id", 3) == 1
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
