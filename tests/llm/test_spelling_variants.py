"""Spelling variants against a comparison of every word with every other."""

from collections import Counter

import numpy as np
import pytest

from burdenmart.llm import spelling_variants as S


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def by_hand(words, ratio=5):
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    rows = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return rows


@pytest.mark.parametrize("frequent, letters", [(500, "abcé"), (3, "ab"), (10, "ab^$"), (30, "abcdefgh")])
def test_variants_equal_a_full_comparison(spark, monkeypatch, frequent, letters):
    monkeypatch.setattr(S, "FREQUENT", frequent)
    rng = np.random.default_rng(frequent)
    words = {"".join(rng.choice(list(letters), rng.integers(2, 12))): int(10 ** rng.uniform(0, 5))
             for _ in range(900)}
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    got = {r.word: tuple(r)[1:] for r in S.spelling_variants(table).collect()}
    assert got == by_hand(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße straße! no\tSTRAßE-straßen", None, "", "straßE " * 3 + "x" * 70_000, "éÉéÉéÉ " * 6,
             "Ωtrailing trailing", "five55five " * 9]
    rows = spark.createDataFrame([(t, "clash") for t in texts] * 2, "text string, word string")
    assert {r.word: r.n for r in S.word_counts(rows).collect()} == {"straße": 12, "éÉéÉéÉ": 12}
    assert S.spelling_variants(S.word_counts(rows.limit(0))).count() == 0


def test_word_tallies_are_passed_on_in_parts(spark, monkeypatch):
    text = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    rows = spark.createDataFrame([(text,)] * 7, "text string").coalesce(1)
    monkeypatch.setattr(S, "TALLY", 100)
    assert Counter(r.n for r in S.word_counts(rows).collect()) == {7: 300}
