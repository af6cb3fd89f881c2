"""Decontamination, spelling variants and collocations against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shoplens.llm import collocations as phrases
from shoplens.llm import decontamination as benchmarks
from shoplens.llm import spelling

DOCS = "doc_id long, text string, lang string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


# -- benchmark decontamination -----------------------------------------------------------
ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog"),
    (1, "same id, other words entirely"),
    (2, "quick brown fox"),
    (None, "ça et là: œuvre"),
    (3, None),
    (4, " ... "),
    (5, "the quick brown fox jumps again and again"),
]
TEXTS = [
    (1, "Intro. The QUICK brown-fox jumps, over the lazy dog! End", "en"),
    (2, "quick brown", "en"),
    (3, "", "en"),
    (4, None, "en"),
    (None, "x ça ET là -- œuvre y", None),
    (5, "fox jumps over the lazy " * 400, "en"),
    (5, "nothing here", "en"),
]


def item_passages(window: int) -> dict[tuple[str, ...], set[str]]:
    found = defaultdict(set)
    for item, text in ITEMS:
        words = re.findall(benchmarks.WORD, (text or "").translate(LOWER))
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            found[tuple(words[i : i + window])].add("" if item is None else str(item))
    return found


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
def test_benchmark_hits_match_brute_force(spark, part_bytes):
    docs = spark.createDataFrame(TEXTS, DOCS).withColumnRenamed("lang", "items")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    hits = benchmarks.benchmark_hits(docs, benchmark, "hits", window=5, part_bytes=part_bytes)
    assert hits.columns == ["doc_id", "text", "items", "hits"]
    passages = item_passages(5)
    for row in hits.collect():
        words = re.findall(benchmarks.WORD, (row.text or "").translate(LOWER))
        covered, items = set(), set()
        for size in {len(p) for p in passages}:
            for i in range(len(words) - size + 1):
                if found := passages.get(tuple(words[i : i + size])):
                    covered |= set(range(i, i + size))
                    items |= found
        assert row.hits.n_words == len(words)
        assert {i for s in row.hits.spans for i in range(s.start, s.end)} == covered
        assert row.hits["items"] == sorted(items)


def test_decontaminate_removes_spans_or_documents(spark):
    docs = spark.createDataFrame(TEXTS, DOCS).withColumnRenamed("lang", "found")
    benchmark = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    cleaned = benchmarks.decontaminate(docs, benchmark, window=9)
    assert cleaned.columns == docs.columns
    texts = [row.text for row in cleaned.collect()]
    assert texts == ["Intro. ! End", *[text for _, text, _ in TEXTS[1:]]]
    kept = benchmarks.decontaminate(docs, benchmark, whole_documents=True, window=9)
    assert kept.count() == len(TEXTS) - 1


def test_decontaminate_empty_tables(spark):
    docs, benchmark = spark.createDataFrame(TEXTS, DOCS), spark.createDataFrame([], "item_id long, text string")
    assert benchmarks.decontaminate(docs, benchmark).count() == len(TEXTS)
    assert benchmarks.decontaminate(docs.limit(0), benchmark).count() == 0


# -- spelling variants -------------------------------------------------------------------
def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("round_bytes", [1 << 20, 64])
def test_near_words_match_brute_force(spark, round_bytes):
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(1, 6))) for _ in range(400)} | {"aaaa", "aaaaa", "x" * 300})
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    found = [(r.word, r.near) for r in spelling.near_words(table, round_bytes=round_bytes).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_spelling_variants_follow_forms(spark):
    counts = {"people": 500, "peple": 20, "peplee": 2, "peopla": 500, "lonely": 7}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = {r.word: r for r in spelling.spelling_variants(table).collect()}
    assert rows["peplee"].form == "peple" and rows["peplee"].root == "people" and rows["peplee"].form_n == 20
    assert rows["people"].form is None and rows["people"].root == "people" and rows["people"].n_near == 2
    assert rows["lonely"].n_near == 0
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_vocabulary_counts_whole_runs(spark):
    docs = spark.createDataFrame([(1, "Éclair éclair ECLAIR9eclair", "fr"), (2, None, None), (3, "eclair" * 3, "fr")], DOCS)
    rows = {r.word: r.n for r in spelling.vocabulary(docs, min_count=1).collect()}
    assert rows == {"Éclair": 1, "éclair": 1, "eclair": 2, "eclair" * 3: 1}


# -- collocations --------------------------------------------------------------------------
def phrase_table(rows: list[tuple], min_count: int, most: int = 4) -> dict[tuple[str, str], int]:
    counts = Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, most + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", " ".join(words[i : i + size])] += 1
    return {phrase: n for phrase, n in counts.items() if n >= min_count}


@pytest.fixture(scope="module")
def chatter() -> list[tuple]:
    draw = random.Random(3)
    rows = []
    for i in range(60):
        words = draw.choices(["a", "b", "B", "c", "é", "to be", "to be or not", "x\u0001"], k=80)
        ends = draw.choices([" ", "\t", ", ", ".\n", "  "], weights=[8, 1, 1, 1, 1], k=80)
        rows.append((i, "".join(w + e for w, e in zip(words, ends)), draw.choice(["en", "de", None])))
    return [*rows, (60, None, "en"), (61, "", None), (62, "a b " * 3000, "en")]


@pytest.mark.parametrize("limits", [{}, {"group_suffixes": 50}, {"group_suffixes": 50, "most_prefixes": 3}])
def test_phrase_counts_match_brute_force(spark, chatter, limits):
    found = phrases.phrase_counts(spark.createDataFrame(chatter, DOCS), min_count=4, **limits).collect()
    assert {(r.lang, r.phrase): r.n for r in found if r.size} == phrase_table(chatter, 4)
    assert all(r.size == len(r.phrase.split(" ")) for r in found if r.size)


def test_collocations_match_brute_force(spark, chatter):
    counts = phrase_table(chatter, 4)
    expected = []
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        inside = [n for (other, longer), n in counts.items() if other == lang and f" {phrase} " in f" {longer} " and longer != phrase]
        if len(words) > 1 and not any(100 * n >= 80 * a for n in inside):
            parts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
            expected.append((lang, min(2_000_000 * a // (x + y) for x, y in parts), a, phrase))
    expected.sort(key=lambda r: (r[0], -r[1], -r[2], r[3].encode()))
    found = phrases.collocations(phrases.phrase_counts(spark.createDataFrame(chatter, DOCS), min_count=4), top=10_000)
    assert [(r.lang, r.score, r.a, r.phrase) for r in found.orderBy("lang", "rank").collect()] == expected
    top = phrases.collocations(phrases.phrase_counts(spark.createDataFrame(chatter, DOCS), min_count=4), top=3)
    assert Counter(r.lang for r in top.collect()) == {"en": 3, "de": 3, "und": 3}


def test_collocations_of_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert phrases.collocations(phrases.phrase_counts(docs)).count() == 0
