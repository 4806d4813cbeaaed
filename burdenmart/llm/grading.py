"""Quality grades by ordinal regression on hashed text.

A text becomes the shares of its hashed three-byte sequences and of words that just repeat the
word before. One weight vector scores it, and
ordered thresholds on that score separate the grades (a cumulative-link model), so neighbouring
grades share what was learned. The model gives the expected grade of a text and the
probability of reaching a grade, by which documents are selected.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.llm.ratings import labelled_sample
from burdenmart.llm.text import SEGMENT, encoded

#: Slots for hashed three-byte sequences; one more feature is the share of repeated words.
SLOTS = 1 << 12
FEATURES = SLOTS + 1

#: Rated documents used for training, at most.
TRAINING_DOCUMENTS = 5000

#: Documents that reach a grade with at least this probability count as reaching it.
LEAST_PROBABILITY = 0.3

#: Steps of the optimiser, its step size and the weight decay.
STEPS, RATE, DECAY = 400, 0.1, 1e-5


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares; zeros for an empty text."""
    found = np.zeros(FEATURES, dtype=np.float32)
    if not text:
        return found
    counts = np.zeros(SLOTS, dtype=np.int64)
    data = b" " + encoded(text) + b" "
    for at in range(0, len(data) - 2, SEGMENT):
        codes = np.frombuffer(data[at:at + SEGMENT + 2], dtype=np.uint8).astype(np.uint32)
        hashed = (codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16) * np.uint32(0x9E3779B1)
        counts += np.bincount(hashed >> np.uint32(20), minlength=SLOTS)
    found[:SLOTS] = np.sqrt(counts / counts.sum())
    words = data.split()
    found[SLOTS] = (sum(map(eq, words, words[1:])) / max(1, len(words))) ** 0.5
    return found


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade >= k) = sigmoid(weights . x - thresholds[k - 1]), thresholds ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, x: np.ndarray) -> np.ndarray:
        """One column for each grade above the lowest."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (x @ self.weights)[:, None], -50, 50)))


def train(x: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Fit by Adam on the likelihood. Thresholds stay ordered because each but the first is the
    one before plus a positive gap. Without two grades to tell apart, every tail is 1/2."""
    top = int(grades.max(initial=0))
    if not len(grades) or grades.min() == top:
        return OrdinalModel(np.zeros(FEATURES, np.float32), np.zeros(max(1, top), np.float32))
    n, rows = len(grades), np.arange(len(grades))
    state = np.zeros(FEATURES + top)  # weights, first threshold, logs of the gaps
    mean, square = np.zeros_like(state), np.zeros_like(state)

    def thresholds(raw: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate((raw[:1], np.exp(raw[1:]))))

    for step in range(1, STEPS + 1):
        raw = state[FEATURES:]
        model = OrdinalModel(state[:FEATURES].astype(np.float32), thresholds(raw))
        tails = np.column_stack((np.ones(n), model.tails(x), np.zeros(n)))
        share = np.maximum(tails[rows, grades] - tails[rows, grades + 1], 1e-9)
        slopes = tails * (1 - tails)
        upper, lower = slopes[rows, grades] / share, slopes[rows, grades + 1] / share
        by_score = (lower - upper) / n
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grades, upper / n)
        np.add.at(by_threshold, grades + 1, -lower / n)
        after = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        slope = np.concatenate((x.T @ by_score.astype(np.float32)
                                + DECAY * state[:FEATURES],
                                after[:1], after[1:] * np.exp(raw[1:])))
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        state -= (RATE * mean / (1 - 0.9**step)
                  / (np.sqrt(square / (1 - 0.99**step)) + 1e-8))
    return OrdinalModel(state[:FEATURES].astype(np.float32), thresholds(state[FEATURES:]))


def fit_grades(documents: DataFrame, ratings: DataFrame, grade: str = "grade",
               limit: int = TRAINING_DOCUMENTS) -> OrdinalModel:
    """A model of the integer grades 0, 1, 2, ... that ``ratings`` (doc_id, grade) gives.

    At most ``limit`` rated documents are used; their features are computed in tasks.
    """
    def vectors(batches):
        for batch in batches:
            rows = [features(t.as_py()).astype(np.float16).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)],
                                             names=["x", "grade"])

    found = (labelled_sample(documents, ratings, grade, limit)
             .mapInArrow(vectors, "x binary, grade int").toArrow())
    x = np.frombuffer(b"".join(found.column("x").to_pylist()), np.float16)
    return train(x.reshape(-1, FEATURES).astype(np.float32),
                 found.column("grade").to_numpy().astype(np.int64))


def graded(model: OrdinalModel, text: str = "text") -> Column:
    """A struct of ``expected`` grade and ``tails``, the probabilities of grade 1, 2, ... or
    more. A NULL or empty text is graded by the thresholds alone."""
    def grade(texts: pa.Array) -> pa.Array:
        tails = [model.tails(features(t.as_py())[None])[0] for t in texts]
        return pa.array([{"expected": float(t.sum()), "tails": t.tolist()} for t in tails],
                        pa.struct([("expected", pa.float64()),
                                   ("tails", pa.list_(pa.float64()))]))

    return F.arrow_udf(grade, "expected double, tails array<double>")(text)


def good_enough(model: OrdinalModel, grade: int = 1, least: float = LEAST_PROBABILITY,
                text: str = "text") -> Column:
    """Whether a text reaches ``grade`` with a probability of at least ``least``."""
    return F.coalesce(F.get(graded(model, text)["tails"], F.lit(grade - 1)), F.lit(0.0)) >= least
