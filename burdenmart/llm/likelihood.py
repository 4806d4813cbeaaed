"""Quality rules in plain columns: text statistics and a likelihood ratio to trusted text.

Words and word pairs are hashed into a fixed number of slots. How often a slot occurs in
trusted documents against the whole corpus gives its log-likelihood ratio; a text's score is
the mean over its n-grams, so long and short texts compare. All of it runs as built-in column
functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.llm.ratings import labelled_sample

#: Slots of the two word distributions.
SLOTS = 10_000

#: Trusted documents whose words make the target distribution, at most.
TRUSTED_DOCUMENTS = 20_000

#: N-grams spread like the corpus that are added to the trusted ones.
PRIOR = 100_000

#: Texts with a lower mean log-likelihood ratio are dropped.
LEAST_RATIO = -0.04

SYMBOLS = "[#*$%&|<>]"


def words(text: Column) -> Column:
    """Runs of characters without ASCII white space; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", -1), "")


def _slots(found: Column) -> Column:
    """Slots of the words and of the pairs of neighbouring words."""
    following = F.slice(found, 2, F.greatest(F.size(found), F.lit(1)))
    pair = F.zip_with(found, following, lambda a, b: F.pmod(F.hash(a, b), F.lit(SLOTS)))
    return F.concat(F.transform(found, lambda w: F.pmod(F.hash(w), F.lit(SLOTS))),
                    F.slice(pair, 1, F.greatest(F.size(found) - 1, F.lit(0))))


def _counts(texts: DataFrame) -> list[int]:
    """How often each slot occurs in the n-grams of the texts."""
    counted = (texts.select(words(F.col("text")).alias("words"))
               .select(F.explode(_slots(F.col("words"))).alias("slot"))
               .groupBy("slot").agg(F.count(F.lit(1)).alias("n")))
    counts = [0] * SLOTS
    for row in counted.collect():  # at most SLOTS rows
        counts[row["slot"]] = row["n"]
    return counts


def log_ratios(corpus: DataFrame, trusted: DataFrame) -> list[float]:
    """log(P_trusted / P_corpus) of every slot.

    PRIOR n-grams spread like the corpus are added to the trusted ones, so slots that few
    trusted documents could show count little.
    """
    target, raw = _counts(trusted), _counts(corpus)
    n_target, n_raw = sum(target), max(1, sum(raw))
    return [log((t * n_raw / r + PRIOR) / (n_target + PRIOR)) if r else 0.0
            for t, r in zip(target, raw)]


def mean_ratio(found: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio of a word array; 0 without words."""
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate(_slots(found), F.lit(0.0), lambda s, slot: s + F.get(table, slot))
    n = F.greatest(2 * F.size(found) - 1, F.lit(1))
    return total / n


def _repeated_words(found: Column, windows: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    ``windows`` has the hash of each window. Sorted with their places, equal windows are
    neighbours.
    """
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    following = F.slice(by_hash, 2, F.size(windows))
    equal = F.zip_with(by_hash, following, lambda a, b: F.when(
        a["h"] == b["h"], F.array(*[x["i"] + k for x in (a, b) for k in range(3)])))
    places = F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull())))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        F.size(places)).cast("long")


def with_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, words, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of each text.

    Words have no ASCII white space; symbols are those of SYMBOLS; a repeated line holds a word
    and equals an earlier line. All are 0 for a NULL or empty text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^ \\t-\\r]"))
    found = F.col("words")
    windows = F.slice(
        F.transform(found, lambda w, i: F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2))),
        1, F.greatest(F.size(found) - 2, F.lit(0)))
    return (documents.select("doc_id", words(F.col("text")).alias("words"),
                             F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
                             lines.alias("lines"))
            .select("doc_id", "words", "n_symbols", "lines", windows.alias("windows"))
            .select("doc_id", "words", F.size("words").cast("long").alias("n_words"),
                    F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w))
                    .alias("word_chars"), F.col("n_symbols").cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines")))
                    .cast("long").alias("n_dup_lines"),
                    _repeated_words(found, F.col("windows")).alias("n_repeat_words")))


def judged(documents: DataFrame, labels: DataFrame, least_words: int = 50,
           repeated_percent: int = 50, least_ratio: float = LEAST_RATIO,
           trusted: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """The statistics of every document with ``ratio``, ``base_failed`` and ``kept``.

    Documents with fewer than ``least_words`` words, or with more than ``repeated_percent`` of
    them in repeated windows, fail. Of the others, those with a mean log-likelihood ratio of at
    least ``least_ratio`` stay. ``labels`` (doc_id, quality) names trusted documents by quality
    1; at most ``trusted`` of them are used, the corpus counts cover every document.
    """
    good = labelled_sample(documents, labels.filter("quality = 1"), "quality", trusted)
    ratios = log_ratios(documents, good)
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (n < least_words) | (100 * repeated > repeated_percent * n)
    return (with_statistics(documents)
            .withColumn("ratio", mean_ratio(F.col("words"), ratios)).drop("words")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("ratio") >= least_ratio)))
