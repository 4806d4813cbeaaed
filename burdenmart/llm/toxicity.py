"""Toxic documents and their offending sentences, learned from document labels alone.

A document is a bag of sentences, and only the document has a label. Each sentence gets a
probability from the sum of its terms' weights; the document's is that of at least one toxic
sentence (noisy-or). Training on document labels thus finds the sentences too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.llm.ratings import labelled_sample
from burdenmart.llm.text import mixed

#: Hashed terms; one weight each.
WORDS = 1 << 20

#: Labelled documents used for training, at most.
TRAINING_DOCUMENTS = 6000

#: Characters in the runs that longer words are also known by.
GRAM = 5

#: A word needs this many training documents to get a weight.
LEAST_DOCUMENTS = 3

#: Steps of the optimiser, its step size, and the pull that sets weights without evidence to 0.
STEPS, RATE, SPARSITY = 120, 0.15, 1e-4

#: Documents and sentences from this probability on are toxic.
TOXIC = 0.3

_ENDS = re.compile(r"[.!?\n]")

#: For each ASCII code and 128, which stands for all others.
_IS_END = np.array([chr(b) in ".!?\n" for b in range(129)])
_IS_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(129)])
_TO_LOWER = np.array([32 * (65 <= b <= 90) for b in range(129)], dtype=np.uint32)

#: First and last characters of scripts that don't put spaces between words.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF),
             (0xF900, 0xFAFF), (0x20000, 0x3FFFF))

#: Punctuation beyond ASCII.
_MARKS = ((0x2000, 0x206F), (0x3000, 0x303F), (0xFF00, 0xFF0F))

#: Factors for the places in a word; longer words use them again.
_FACTORS = mixed(np.arange(1, 4097, dtype=np.uint64))


def _within(codes: np.ndarray, ranges: tuple) -> np.ndarray:
    found = np.zeros(len(codes), dtype=bool)
    if len(codes) and codes.max() >= ranges[0][0]:
        for first, last in ranges:
            found |= (codes >= first) & (codes <= last)
    return found


def _grams(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` characters from each start on."""
    total = np.full(len(starts), width, dtype=np.uint64)
    for k in range(width):
        total += codes[starts + k] * _FACTORS[k]
    return mixed(total)


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of a text, and the number of the sentence each stands in.

    Terms are whole words; the runs of GRAM characters in longer words, which inflected forms
    share; and pairs of characters in scripts without spaces.
    """
    codes = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ascii_codes = np.minimum(codes, 128).astype(np.uint8)
    sentences = np.cumsum(_IS_END[ascii_codes], dtype=np.int32)
    letter = _IS_LETTER[ascii_codes]
    if codes.max() > 127:
        letter |= (codes >= 0xC0) & ~_within(codes, _MARKS)
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    unspaced = _within(codes, _UNSPACED) & letter
    codes = (codes + _TO_LOWER[ascii_codes]) * letter.astype(np.uint64)
    lengths = ends - starts
    places = np.flatnonzero(letter)
    firsts = np.cumsum(lengths) - lengths
    factors = _FACTORS[(np.arange(len(places)) - np.repeat(firsts, lengths)) % len(_FACTORS)]
    words = mixed(np.add.reduceat(codes[places] * factors, firsts))

    # a run may begin with the space before its word and end with the one after it
    runs = np.where(lengths > GRAM, lengths + 3 - GRAM, 0)
    grams = np.repeat(starts - 1 - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
    pairs = np.flatnonzero(unspaced[1:] & unspaced[:-1])
    terms = np.concatenate([words, _grams(codes, grams, GRAM), _grams(codes, pairs, 2)])
    at = np.concatenate([starts, grams + 1, pairs])
    return (terms & np.uint64(WORDS - 1)).astype(np.int32), sentences[at]


@dataclass(frozen=True)
class SentenceModel:
    weights: np.ndarray
    bias: float

    def sentences(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and log-odds of the sentences that have words."""
        words, sentences = bag(text)
        if not len(words):
            return sentences, np.empty(0)
        numbers, places = np.unique(sentences, return_inverse=True)
        return numbers, self.bias + np.bincount(places, self.weights[words])


def noisy_or(odds: np.ndarray) -> float:
    """The probability that at least one of the sentences is toxic."""
    return float(-np.expm1(-np.logaddexp(0, odds).sum()))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> SentenceModel:
    """Fit by Adam on the noisy-or likelihood. Words of few documents get no weight."""
    weights = np.zeros(WORDS, dtype=np.float32)
    if not len(labels) or labels.min() == labels.max():
        return SentenceModel(weights, -20.0 if not labels.sum() else 20.0)
    spread = np.bincount(np.concatenate([np.unique(w) for w, _ in bags]), minlength=WORDS)
    used = np.flatnonzero(spread >= LEAST_DOCUMENTS)
    column = np.full(WORDS, -1)
    column[used] = np.arange(len(used))

    owner, words, places, total = [], [], [], 0
    for doc, (w, s) in enumerate(bags):
        if len(w):
            numbers, at = np.unique(s, return_inverse=True)
            known = column[w] >= 0
            words.append(column[w][known])
            places.append(at[known] + total)
            owner.append(np.full(len(numbers), doc))
            total += len(numbers)
    owner, words, places = map(np.concatenate, (owner, words, places))

    state = np.zeros(len(used) + 1)
    state[-1] = -5.0
    mean, square = np.zeros_like(state), np.zeros_like(state)
    toxic = labels[owner] == 1
    for step in range(1, STEPS + 1):
        odds = state[-1] + np.bincount(places, state[words], minlength=total)
        clean = np.bincount(owner, np.logaddexp(0, odds), minlength=len(labels))
        pull = np.where(toxic, 1 / np.expm1(np.clip(clean, 1e-6, 500))[owner], -1.0)
        by_odds = -pull / (1 + np.exp(-np.clip(odds, -50, 50))) / len(labels)
        slope = np.append(np.bincount(words, by_odds[places], minlength=len(used)),
                          by_odds.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        pace = RATE / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        state -= pace * mean / (1 - 0.9**step)
        state[:-1] = np.sign(state[:-1]) * np.maximum(
            np.abs(state[:-1]) - pace[:-1] * SPARSITY, 0)
    weights[used] = state[:-1]
    return SentenceModel(weights, float(state[-1]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                 limit: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """A sentence model from ``labels`` (doc_id, 0 or 1) of at most ``limit`` documents."""
    def bags(batches):
        for batch in batches:
            found = [bag(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1)]
                + [batch.column(1)], names=["words", "sentences", "label"])

    rows = (labelled_sample(documents, labels, label, limit)
            .mapInArrow(bags, "words binary, sentences binary, label int").toArrow())
    return train([(np.frombuffer(w, np.int32), np.frombuffer(s, np.int32)) for w, s in
                  zip(rows.column("words").to_pylist(), rows.column("sentences").to_pylist())],
                 rows.column("label").to_numpy())


def toxicity(model: SentenceModel, text: str = "text") -> Column:
    """A struct of a text's ``score`` (0 to 1) and its offending ``sentences``: start, end (in
    characters) and probability. A text without words has the score 0."""
    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            numbers, odds = model.sentences(text)
            score, found = noisy_or(odds), []
            if score >= TOXIC:
                cuts = [m.end() for m in _ENDS.finditer(text)]
                bounds = [0, *cuts, len(text)]
                found = [{"start": bounds[n], "end": bounds[n + 1], "score": noisy_or(z)}
                         for n, z in zip(numbers.tolist(), odds) if noisy_or(z) >= TOXIC]
            out.append({"score": score, "sentences": found})
        return pa.array(out, pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))

    return F.arrow_udf(judge, "score double, sentences array<struct<start: int, end: int, "
                       "score: double>>")(text)
