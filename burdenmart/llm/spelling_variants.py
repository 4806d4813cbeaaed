"""Rare spellings grouped under the frequent word that they differ from by one character.

Words of similar spelling are found with an index of grams of variable length:

- A dictionary of frequent grams is counted over the vocabulary and pruned to those that a fixed
  share of the words has, which bounds its size at any vocabulary.
- The gram at a place of a word starts with two characters and grows while it is frequent. Its
  end depends on its own characters only, so an edit elsewhere in the word leaves it as it is.
- An edit affects the grams that cover its place. Of two grams that don't overlap, at most one is
  affected, so each similar word is in one of two lists: the words with the first gram at the same
  distance from their start, or those with the second at the same distance from their end. Each
  word chooses the two grams with the shortest lists.

Words that meet in a list are then compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenmart.llm.text import LOWER, encoded
from burdenmart.sources.tables import saved

#: Letters of words: A-Z, a-z and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"

LEAST_LENGTH = 6
LEAST_COUNT = 5

#: A form occurs at least this many times as often as its variants.
FORM_RATIO = 5

#: A gram grows while more than one word in this many has it.
FREQUENT = 500

#: Grams of fewer than one word in this many are not in the dictionary.
LISTED = 5000

#: Words counted in a task's memory before they are passed on.
TALLY = 500_000


def _tally(least_length: int):
    """Task function: (word, n) from texts; a word can come several times."""
    word = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def batch_of(tally: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(tally.keys(), pa.string()), pa.array(tally.values(), pa.int64())],
            names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Counter()
        for batch in batches:
            for text in batch.column(0):
                tally.update(word.findall(encoded(text.as_py()).translate(LOWER).decode()))
                if len(tally) > TALLY:
                    yield batch_of(tally)
                    tally.clear()
        yield batch_of(tally)

    return run


def word_counts(documents: DataFrame, least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): how often each word occurs in the ``text`` of all ``documents``.

    Words are maximal runs of LETTERS with A-Z as a-z; shorter and rarer ones are left out. A
    NULL text has no words; repeated rows count each.
    """
    return (documents.select("text").mapInArrow(_tally(least_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: (gram, n) for the grams that enough words of a batch have."""
    for batch in batches:
        words, size, known = batch.column(0).to_pylist(), 2, None
        while words:
            counted = Counter(w[a:a + size] for w in words for a in range(len(w) - size + 1)
                              if known is None or w[a:a + size - 1] in known)
            known = {g: n for g, n in counted.items() if n >= max(2, len(words) // LISTED)}
            if not known:
                break
            yield pa.RecordBatch.from_arrays(
                [pa.array(known.keys(), pa.string()), pa.array(known.values(), pa.int64())],
                names=["gram", "n"])
            size += 1


def gram_dictionary(words: DataFrame) -> tuple[dict[str, int], int]:
    """The listed grams with their counts, and the count above which a gram is frequent.

    Words have about ten places, so the dictionary has at most some 10 * LISTED grams of each
    length, whatever the number of words. It only steers the search: similar words are found with
    any dictionary.
    """
    total = words.count()
    counted = (words.select("word").mapInArrow(_count_grams, "gram string, n long")
               .groupBy("gram").agg(F.sum("n").alias("n")).filter(F.col("n") >= total / LISTED))
    return {r.gram: r.n for r in counted.collect()}, total // FREQUENT


def grams(word: str, known: dict[str, int], frequent: int, longest: int) -> list[tuple[int, int]]:
    """(start, end) of the gram at each place of a word."""
    out = []
    for start in range(len(word) - 1):
        end, last = start + 2, min(len(word), start + longest)
        while end < last and known.get(word[start:end], 0) > frequent:
            end += 1
        out.append((start, end))
    return out


def chosen_grams(found: list[tuple[int, int]], known: dict[str, int], word: str
                 ) -> tuple[tuple[int, int], tuple[int, int]]:
    """The two grams without overlap that the fewest words have."""
    cost = [known.get(word[a:b], 0) for a, b in found]
    # the cheapest gram that ends at or before each place
    before = [(float("inf"), None)] * (len(word) + 1)
    for c, gram in zip(cost, found):
        before[gram[1]] = min(before[gram[1]], (c, gram), key=lambda x: x[0])
    for at in range(1, len(before)):
        before[at] = min(before[at], before[at - 1], key=lambda x: x[0])
    _, left, right = min(((before[gram[0]][0] + c, before[gram[0]][1], gram)
                          for c, gram in zip(cost, found)), key=lambda x: x[0])
    return left, right


def _lists(known: dict[str, int], frequent: int):
    """Task function: for each word the lists it is in (held), and those where it looks for
    partners (sought).

    A list is named by its words' length, a gram, and the gram's distance from their start (<) or
    end (>). Partners are as long as the word or one longer. A gram takes up at most half of the
    list's words, so two always fit. A partner in the second gram's list that has the first gram
    too is already in the first list: ``place`` and ``gram`` tell it.
    """
    def name(size: int, side: str, distance: int, gram: str) -> str:
        return f"{size}{side}{distance}{gram}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = held, sought, places, firsts = [], [], [], []
            for word in batch.column(0).to_pylist():
                size = len(word)
                own = grams(word, known, frequent, size // 2)
                held.append([name(size, "<", a, word[a:b]) for a, b in own]
                            + [name(size, ">", size - a, word[a:b]) for a, b in own])
                lists, place, first = [], [], []
                for other in (size, size + 1):
                    if other // 2 != size // 2:
                        own = grams(word, known, frequent, other // 2)
                    (a, b), (c, d) = chosen_grams(own, known, word)
                    lists += [name(other, "<", a, word[a:b]), name(other, ">", size - c, word[c:d])]
                    place += [None, a + 1]
                    first += [None, word[a:b]]
                sought.append(lists)
                places.append(place)
                firsts.append(first)
            types = pa.string(), pa.string(), pa.int32(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(c, pa.list_(t)) for c, t in zip(columns, types)]],
                names=["word", "n", "held", "list", "place", "gram"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): pairs of ``words`` (word, n) that differ by exactly one inserted, deleted
    or replaced character, each pair once. Words are distinct and have two or more characters."""
    marked = saved(words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("word"), "n"),
                   "words")
    listed = saved(marked.mapInArrow(
        _lists(*gram_dictionary(marked)), "word string, n long, held array<string>, "
        "list array<string>, place array<int>, gram array<string>"), "word-lists")
    index = listed.select(F.explode("held").alias("list"), F.col("word").alias("b"),
                          F.col("n").alias("b_n"))
    sought = listed.select(F.col("word").alias("a"), F.col("n").alias("a_n"),
                           F.inline(F.arrays_zip("list", "place", "gram")))
    once = (F.length("b") > F.length("a")) | (F.col("b") > F.col("a"))
    fresh = F.col("gram").isNull() | (F.expr("substring(b, place, length(gram))") != F.col("gram"))
    plain = [F.expr(f"substring({w}, 2, length({w}) - 2)").alias(w) for w in ("a", "b")]
    return (sought.join(index, "list").filter(once & fresh & (F.levenshtein("a", "b", 1) == 1))
            .select(plain[0], "a_n", plain[1], "b_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form, ...) with ``root``: where the forms lead from each word at last.

    Each round doubles the steps taken. A form is more frequent than its variant, so there are no
    circles, and chains are as long as the logarithm of the largest count.
    """
    steps = saved(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")),
                  "roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = saved(steps.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"),
            F.col("further").isNotNull().alias("moved")), "roots")
        if steps.filter("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return forms.join(steps.select("word", "root"), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of ``words`` (word, n).

    ``n_near`` counts the words that differ by one character. The most frequent of them is the
    word's form if it occurs at least ``ratio`` times as often; of equals the first in code-point
    order. ``root`` follows the forms to the last one. Words without a form are their own root.
    """
    words = saved(words.select("word", "n"), "vocabulary")
    ways = ("named_struct('word', {0}, 'near', struct(-{1}_n AS n, {1} AS word))".format(*w)
            for w in ("ab", "ba"))
    pairs = near_words(words).select(F.inline(F.array(*map(F.expr, ways))))
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    chosen = -F.col("near.n") >= ratio * F.col("n")
    forms = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("near.word")).alias("form"),
        F.when(chosen, -F.col("near.n")).alias("form_n")), "forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
