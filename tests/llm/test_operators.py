"""Corpus operators against plain Python on small made-up rows, odd ones included."""

import base64
import gzip
import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_each_group
from burdenmart.llm import grading, similarity_join, toxicity
from burdenmart.llm.decontamination import decontaminated, with_benchmark_hits
from burdenmart.llm.fm_index import FMIndex
from burdenmart.llm.jobs import vocabulary_file
from burdenmart.llm.likelihood import with_statistics
from burdenmart.llm.line_dedup import without_repeated_lines
from burdenmart.llm.packing import WINDOW, packed_sequences
from burdenmart.llm.secret_scan import scan
from burdenmart.llm.similarity_join import near_duplicate_components
from burdenmart.llm.text import shingles
from burdenmart.llm.tokens import WordTokenizer
from burdenmart.llm.url_filter import judged_urls
from burdenmart.llm.wrappers import article, extracted

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, row string, n_dropped string"


def made_up_texts():
    """Random prose, copies, near copies, a shared passage, one long text, blanks and NULLs."""
    rng = np.random.default_rng(5)
    prose = [" ".join(rng.choice(WORDS, n)) for n in (80, 120, 60, 3, 9, 20_000)]
    near = prose[0].split()
    near[40] = "changed"
    shared = " ".join(rng.choice(WORDS, 15))
    texts = [*prose, prose[0], prose[0].upper(), " ".join(near), f"{prose[2]}\n{shared}\nend",
             f"other start\n{shared}\n{shared}", "", None, " \n\t", "é ü\u00a0ñ", prose[1]]
    return [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [
        (3, texts[3], "clash", "clash"), (None, prose[1], "clash", "clash")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


def near_duplicates_by_hand(texts):
    """(doc_id, n_shingles, component_id) by comparing every text with every other."""
    rows = [(d, set(shingles(t).tolist())) for d, t in texts]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and len(a & b) >= Fraction(4, 5) * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    found = []
    for (doc, held), own in zip(rows, group):
        ids = [d for (d, _), g in zip(rows, group) if g == own and d is not None]
        found.append((doc, len(held), min(ids) if held and ids else doc))
    return found


def test_near_duplicate_components(documents):
    want = near_duplicates_by_hand([r[:2] for r in made_up_texts()])
    got = [tuple(r) for r in near_duplicate_components(documents).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert near_duplicate_components(documents.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(WORDS[i:i + 60]) for i in (0, 100, 200))
    rows = [(2, a), (1, a), (1, a), (None, a), (None, b), (None, b), (3, c), (3, c + " more"),
            (4, a[::-1]), (4, b[::-1]), (5, ""), (5, ""), (6, None), (None, ""), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for table in (docs.repartition(3), docs.union(docs).filter("doc_id IS NOT NULL OR text <> ''")):
        got = [tuple(r) for r in keep_one_of_each_group(spark, table, "").collect()]
        assert sum(d == 3 for d, _ in got) == 1
        assert sorted((r for r in got if r[0] != 3 and r != (None, "")), key=str) == sorted(
            [(1, a), (None, b), (4, a[::-1]), (4, b[::-1]), (5, ""), (6, None), (7, "")], key=str)


def test_near_duplicates_around_the_threshold(spark):
    """Copies with a few to many changes, cuts and additions: about half just miss a link."""
    rng = np.random.default_rng(11)
    sources = [rng.choice(WORDS, 150).tolist() for _ in range(3)]
    texts = []
    for i in range(240):
        words = list(sources[i % 3])
        for at in rng.integers(0, len(words), rng.integers(0, 9)):
            words[at] = f"own{rng.integers(0, 300)}"
        words = words[rng.integers(0, 20):] + rng.choice(WORDS, rng.integers(0, 20)).tolist()
        texts.append((i, " ".join(words)))
    got = near_duplicate_components(
        spark.createDataFrame(texts, "doc_id long, text string").repartition(5))
    want = near_duplicates_by_hand(texts)
    assert 10 < len({c for *_, c in want}) < 200
    assert sorted(map(tuple, got.collect())) == want


def test_short_texts_of_one_template_never_meet(spark, monkeypatch):
    """They share most shingles, but too few for a link."""
    texts = [(i, f"this order was sent to you by our shop {i}") for i in range(3000)]
    compared = []
    across = similarity_join._across_components
    monkeypatch.setattr(similarity_join, "_across_components",
                        lambda *a: compared.append(across(*a)) or compared[0])
    got = near_duplicate_components(spark.createDataFrame(texts, "doc_id long, text string"))
    assert all(r.component_id == r.doc_id for r in got.collect())
    assert compared[0].count() == 0


def test_lists_of_shingles_are_shuffled_few_times(spark):
    listed = spark.createDataFrame([(t, s, 10, 1, t, t) for t in (1, 2) for s in (5, 6, 7)],
                                   "token long, set_id long, size int, shared int, place int, rank int")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as for lists too long to be broadcast
    try:
        pairs = similarity_join._pairs_with_hubs(listed, Fraction(4, 5))
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, pairs.collect())) == [(7, 5), (7, 6)]
    finally:
        spark.conf.set(name, before)
    assert plan.count("Exchange hashpartitioning") <= 5


def test_repeated_lines(documents):
    rows, first = made_up_texts(), {}

    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate({i: i + 32 for i in range(65, 91)})

    for doc, text, *_ in rows:
        for line in (text or "").split("\n") if doc is not None else ():
            if len(key(line)) >= 10:
                first[key(line)] = min(doc, first.get(key(line), doc))
    want = [(d, t if t is None or d is None else "\n".join(
        x for x in t.split("\n") if first.get(key(x), d) >= d)) for d, t, *_ in rows]
    got = without_repeated_lines(documents).select("doc_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert without_repeated_lines(documents.limit(0)).count() == 0


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    for _ in range(50):
        runs = [[*rng.integers(1, 4, rng.integers(1, 12)), 0] for _ in range(5)]
        sequence = np.concatenate(runs)
        phrases = rng.integers(1, 5, (5, 3))
        index = FMIndex(sequence)
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            places = [i for i in range(len(sequence) - 2) if (sequence[i:i + 3] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high))) == places


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_passages_are_found_and_cut(spark, block_bytes):
    item = " ".join(WORDS[:14])
    benchmark = spark.createDataFrame(
        [(1, item), (1, item), (2, "Only three words"), (3, None), (None, "...")],
        "item_id long, text string")
    docs = spark.createDataFrame(
        [(0, f"Before, {item.upper()}! After"), (1, " ".join(WORDS[1:9])), (2, None),
         (3, "only, THREE words only three words")], "doc_id long, text string")
    found = with_benchmark_hits(docs, benchmark, "f", block_bytes).orderBy("doc_id").collect()
    assert [(r.f.n_words, [tuple(s) for s in r.f.spans], r.f["items"]) for r in found] == [
        (16, [(1, 15)], [1]), (8, [], []), (0, [], []), (6, [(0, 6)], [2])]
    cut = [r.text for r in decontaminated(docs, benchmark).orderBy("doc_id").collect()]
    assert cut == ["Before, ! After", " ".join(WORDS[1:9]), None, ""]


def test_packing_round_trip(documents):
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packed_sequences(documents, vocabulary_file()).collect()
    for doc, text, *_ in made_up_texts():
        if doc in (3, None):
            continue
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc)
        assert b"".join(x for _, x in own) == ids.tobytes()
    for number in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == WINDOW or at & (at - 1) == 0


def test_tokenizer_equals_the_public_one_on_odd_white_space():
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = np.random.default_rng(2)
    parts = ["a", "b", " ", " ", "\n", "\t", "'s", "1", "é", "日", "!", "  "]
    texts = ["".join(rng.choice(parts, 20)) for _ in range(2000)]
    got = WordTokenizer(vocabulary_file()).encode(texts)
    want = exact.encode_batch(texts, add_special_tokens=False)
    assert all(a.tolist() == b.ids for a, b in zip(got, want))


def test_secrets_in_nested_encodings():
    plain = 'password = "made-up-for-this-test"'  # not a real credential
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    for hidden in (base64.b64encode(plain.encode()).decode(), packed,
                   base64.b64encode(packed.encode()).decode(),
                   "".join(f"\\u{ord(c):04x}" for c in plain),
                   "".join(f"%{b:02x}" for b in plain.encode())):
        found, every = scan(f"é {hidden} end")
        assert found == [] and len(every) == 1
        start, kind, end = every[0]
        assert kind == 0 and 2 <= start < end <= 2 + len(hidden)
    assert scan(plain)[0] == scan(plain)[1] == [(0, 0, len(plain) - 1)]
    assert scan(None) == scan("") == ([], [])


@pytest.mark.parametrize("hidden", [
    "%FF" + "".join(f"%{b:02X}" for b in b"secret=hunter2"),
    "\\ud800" + "".join(f"\\u{b:04x}" for b in b"secret=hunter2"),
    *(before + base64.b64encode(b"secret=hunter2").decode() for before in ("x", "/a/b/", "/data/in/")),
    *(base64.b64encode("caf\u00e9 secret=hunter2 \u00e9t\u00e9".encode(code)).decode()
      for code in ("latin-1", "utf-16", "utf-16-be")),
    base64.b64encode(b"\x01\x02secret=hunter2\x03").decode()])
def test_secrets_among_other_bytes_and_letters(hidden):
    text = f"Made up: {hidden} end"
    plain, every = scan(text)
    assert plain == [] and len(every) == 1
    start, kind, end = every[0]
    assert kind == 0 and 9 <= start < end <= 9 + len(hidden)


def test_encoded_secrets_wherever_they_stand():
    # none of these is a real credential
    short = base64.b64encode(b"secret=hunter2").decode()
    text = f"a {short} b {short} c"
    assert [text[a:b] for a, _, b in scan(text)[1]] == [short[:19]] * 2

    rng = np.random.default_rng(3)
    prose = " ".join(rng.choice(WORDS, 60))
    for cut in range(0, 76, 4):  # the secret lies at a line break for some of these
        lines = base64.encodebytes(f"{prose[:cut]} password=made-up-for-this-test {prose}"
                                   .encode()).decode()
        (start, kind, end), = scan(f"x:\n{lines}\nend")[1]
        part = f"x:\n{lines}"[start:end].replace("\n", "")
        assert kind == 0 and 4 * 30 // 3 <= len(part) <= 4 * 30 // 3 + 2

    packed = base64.encodebytes(gzip.compress(
        f"{' '.join(rng.choice(WORDS, 900))} token: made-up-for-this-test".encode())).decode()
    assert scan(f"{packed}\nend")[1] == [(0, 0, len(packed) - 1)]


@pytest.mark.parametrize("filler", ["words and ", "\0", "%%%% "])
def test_secrets_at_the_end_of_large_compressed_parts(filler):
    large = filler * ((70 << 20) // len(filler)) + " token=made-up-for-this-test"  # not a real one
    packed = base64.b64encode(gzip.compress(large.encode())).decode()
    assert scan(packed)[1] == [(0, 0, len(packed))]


def test_text_statistics(spark):
    texts = ["a b c a b c", "x\nx\n \n \ny", "#a $b", "", None, "one two", "q w e q w e q"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[2:] for r in with_statistics(rows).collect()}
    assert got == {0: (6, 6, 0, 0, 6), 1: (3, 3, 0, 1, 0), 2: (2, 4, 2, 0, 0), 3: (0,) * 5,
                   4: (0,) * 5, 5: (2, 6, 0, 0, 0), 6: (7, 7, 0, 0, 7)}


def test_url_rules_and_list(spark):
    pages = spark.createDataFrame(
        [(0, "http://A.example.org/es/1"), (1, "http://example.org/en/12"), (2, "x://org"),
         (3, "https://www.bad.net/p/?utm_source=a#b"), (4, "http://good.net/p"), (5, None),
         (6, "no scheme"), (7, "http://notorg/")], "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.net/p",), (None,)], "url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judged_urls(pages, listed).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"),
                   2: (None, "allow"), 3: (None, "block"), 4: (None, "allow"),
                   5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_articles_without_what_surrounds_them(spark):
    pages = [(i, "http://h.net/", f"<title>t</title><div class='side-bar menu'>m</div><div>Site name"
              f"</div><div class=text><p>News <b>no</b>.&nbsp;{i}<p>a &lt; b</div>"
              "<section id=comments>I disagree</section><script>'</p>'</script>") for i in range(4)]
    pages += [(9, None, None), (10, "http://x.net", "<nav>n</nav><article><h1>H</h1>x<br>y")]
    got = {r.page_id: r.text for r in extracted(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"News no. {i} a < b" for i in range(4)}, 9: "", 10: "H x y"}


@pytest.mark.parametrize("page", [
    "<div class='layout with-sidebar'><article>Text</article><div class=sidebar>s</div></div>",
    "<article class='post comments-open'>Text<section id=comments><article>c</article></section>",
    "<form id=page><div class=widget><main>Text</main></div></form>",
    "<svg class='i' /><article>Text</article><svg><text>s</text></svg>",
    "<svg/><div class=ad /><article>Text</article><div class='site-footer'>f</div>",
    "<div data-id=menu>Text</div><aside><article>a</article></aside>",
    "<article>Text<div class='ad-slot'>Buy</div><div class='user-comments'>c</div></article>",
    "<article><div class=post-header>Text</div><ul class='post-comments'><li>c</ul></article>"])
def test_no_article_is_taken_for_its_surroundings(page):
    assert article(page) == "Text"


def test_what_a_site_repeats_within_its_articles_is_left_out(spark):
    pages = [(i, "http://h.net/", f"<article><h1>Title {i}</h1><p>Read our app!<p>News {i}"
              f"{'<p>More' * (i % 2)}<p>Call us.</p><div>All rights reserved</div></article>")
             for i in range(12)]
    pages += [(i, "http://same.net/", f"<div>{i}</div><main>Always</main>") for i in range(12, 16)]
    got = {r.page_id: r.text for r in extracted(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Title {i} News {i}{' More' * (i % 2)}" for i in range(12)},
                   **{i: "Always" for i in range(12, 16)}}


def test_what_articles_of_a_kind_share_stays(spark):
    pages = [(i, "http://cook.net/", f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>Salt<li>{i} eggs"
              f"</ul><h2>Method</h2><p>Stir.<p>Wait {i} minutes</p><h2>About us</h2><p>We cook.</article>")
             for i in range(12)]
    got = {r.page_id: r.text for r in extracted(
        spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)).collect()}
    assert got == {i: f"Dish {i} Ingredients Salt {i} eggs Method Stir. Wait {i} minutes" for i in range(12)}


def test_pages_of_a_large_host_keep_their_number(spark):
    pages = [(i % 1500, f"http://{'big' if i % 3 else i}.net/", f"<div>Name</div><p>{i % 1500}") for i in range(3000)]
    schema = "page_id long, url string, html string"
    got = sorted((r.page_id, r.text[-len(str(r.page_id)):]) for r in extracted(
        spark.createDataFrame(pages, schema)).collect())
    assert got == sorted((i % 1500, str(i % 1500)) for i in range(3000))
    assert extracted(spark.createDataFrame([], schema)).collect() == []


def test_clean_words_that_begin_like_toxic_ones():
    rng = np.random.default_rng(4)
    toxic = ["worthless", "disgusting", "\u5783\u573e"]  # made-up labels: these words make a text toxic
    texts = [" ".join(rng.choice(WORDS, 12)) + ". " for _ in range(300)]
    labels = np.arange(300) % 2
    for i in range(1, 300, 2):
        word = toxic[i // 2 % 3]
        texts[i] += f"You are {word}." if word.isascii() else f"\u4f60\u662f{word}\u4eba."
        texts[i - 1] += "You are here. \u4f60\u662f\u597d\u4eba."
    model = toxicity.train([toxicity.bag(t) for t in texts], labels)

    def found(text):
        return toxicity.noisy_or(model.sentences(text)[1]) >= toxicity.TOXIC

    assert all(map(found, ["So worthless!", "A disgusting thing", "\u4ed6\u4eec\u90fd\u662f\u5783\u573e\u5417"]))
    assert not any(map(found, ["It is worth it", "In disguise", "worthy", "\u4ed6\u4eec\u90fd\u662f\u597d\u4eba", ""]))


def test_classifiers_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    grades = labels.select("doc_id", F.col("quality").alias("grade"), "toxic")
    quality = grading.fit_grades(docs, grades.filter(~held_out))
    toxic = toxicity.fit_toxicity(docs, grades.filter(~held_out))
    rows = (docs.join(grades.filter(held_out), "doc_id")
            .select("grade", "toxic", grading.good_enough(quality).alias("kept"),
                    toxicity.toxicity(toxic)["score"].alias("score")).collect())
    kept = [r.kept for r in rows if r.grade == 1]
    dropped = [not r.kept for r in rows if r.grade == 0]
    assert np.mean(kept) > 0.99 and np.mean(dropped) > 0.9
    caught = [r.score >= toxicity.TOXIC for r in rows if r.toxic == 1]
    clean = [r.score < toxicity.TOXIC for r in rows if r.toxic == 0]
    assert np.mean(caught) > 0.85 and np.mean(clean) > 0.97
