"""Corpus operators against brute-force versions, on small tables with odd rows.

All texts, ids and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import language_model as lm
from shoplens.llm import packing, spot_signatures, toxicity
from shoplens.llm.bpe_codec import decode_texts, encode_texts
from shoplens.llm.conversations import format_conversations
from shoplens.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from shoplens.llm.repeated_passages import remove_repeated_passages, repeated_passages
from shoplens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from shoplens.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the quick brown fox jumps over a lazy dog while many small birds sing in an old green tree".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def odd_rows() -> list[tuple]:
    long = prose(1, 4000)
    texts = [
        None, "", "   \n\t ", "One", "one", "Ärger ÄRGER ärger", long, long.upper(), long + " end", "a" * 3000,
        "<|endoftext|>hi<|endoftext|> there <|startoftext|>", "don't we'LL 12345 你好 🎉🎉  x", "ΑΣ ΣΑΣ", prose(2, 40),
        prose(3, 10) + " " + prose(2, 40), prose(2, 40) + " tail", "the of and",
    ]
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 5 == 0 else f"s{i % 2}", None) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_match_the_library(docs, empty):
    tokenizer = library("byte_bpe_50k.json")
    for row in token_counts(docs).collect():
        assert row["n_tokens"] == len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids)
    assert token_counts(empty).count() == 0


def test_codec_matches_the_library_and_decodes(docs, empty):
    tokenizer = library("word_bpe_49k.json")
    for row in decode_texts(encode_texts(docs)).collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert decode_texts(encode_texts(empty)).count() == 0


def plain(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates_keep_the_largest_id(spark, docs, empty):
    repeated = spark.createDataFrame([(4, "one", "x", "y", 1), (None, "one", None, None, None)], SCHEMA)
    rows = docs.union(repeated)
    groups = defaultdict(list)
    for row in rows.collect():
        groups[plain(row["text"])].append(row["doc_id"])
    marked = mark_exact_duplicates(rows).collect()
    assert len(marked) == rows.count()
    for row in marked:
        ids = groups[plain(row["text"])]
        assert (row["keep_id"], row["group_size"]) == (max(i for i in ids if i is not None), len(ids))
    assert Counter(plain(r["text"]) for r in marked if r["kept"]) == Counter(groups.keys())
    kept = drop_exact_duplicates(rows)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in marked if r["kept"])
    assert mark_exact_duplicates(empty).count() == drop_exact_duplicates(empty).count() == 0


def test_repeated_passages_match_brute_force(docs, empty):
    rows = {r["doc_id"]: (r["text"] or "").split() for r in docs.collect()}
    first = {}
    for i in sorted(rows):
        for k in range(len(rows[i]) - 12):
            first.setdefault(tuple(rows[i][k : k + 13]), i)
    for row in repeated_passages(docs, blocks=5).collect():
        words = rows[row["doc_id"]]
        keep = [True] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < row["doc_id"]:
                keep[k : k + 13] = [False] * 13
        assert row["kept_text"] == " ".join(w for w, k in zip(words, keep) if k)
        assert row["n_removed"] == keep.count(False) == sum(s["end"] - s["start"] for s in row["removed_spans"])
    cleaned = remove_repeated_passages(docs)
    assert cleaned.columns == docs.columns
    assert cleaned.where("doc_id = 2").first()["text"] == "   \n\t "
    assert repeated_passages(empty).count() == 0


def fingerprint(text: str | None) -> int:
    words = plain(text).split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(spark, empty):
    base = prose(7, 400).split()
    texts = [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 400, 10)] + [prose(i, 60) for i in range(40)] + ["", None]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    prints = [fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = {r["doc_id"]: r for r in near_duplicate_groups(rows).collect()}
    assert [found[i]["simhash"] & (2**64 - 1) for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == component
    assert len(set(component)) < len(component)
    assert {r["doc_id"] for r in drop_near_duplicates(rows).collect()} == set(component)
    assert near_duplicate_groups(empty).count() == 0


def test_near_duplicates_without_or_with_repeated_ids_leave_one_row_each(spark):
    copied, clean, unnamed = prose(11, 60), prose(12, 60), prose(13, 60)
    rows = [(1, copied), (2, copied), (2, clean), (None, unnamed), (None, unnamed), (5, prose(14, 60)), (5, prose(14, 60))]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    found = Counter((r["doc_id"], r["text"]) for r in drop_near_duplicates(docs).collect())
    assert found == Counter([(1, copied), (2, clean), (None, unnamed), (5, prose(14, 60))])


def test_packing_places_every_token_once(docs, empty):
    tokenizer = library("byte_bpe_50k.json")
    ids = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    found, filled = defaultdict(dict), defaultdict(list)
    for row in packing.pack_documents(docs, size=64).collect():
        found[row["doc_id"]][row["start"]] = np.frombuffer(row["token_ids"], "<u4").tolist()
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
    assert {i: sum((p[s] for s in sorted(p)), []) for i, p in found.items()} == ids
    for sequence, places in filled.items():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or sequence == max(filled)
    assert packing.pack_documents(empty).count() == 0


def test_mixture_holds_the_weights_until_a_source_runs_out():
    shares = packing.mixture({"a": 6400, "b": 25600}, {"a": 1, "b": 1})
    per_sequence = Counter()
    for _, length, sequence, _ in packing.pieces(shares["a"], 0, 6400, 1024):
        per_sequence[sequence] += length
    assert set(per_sequence[s] for s in range(12)) == {512}


def test_toxicity_is_learnt_from_labels(spark, empty):
    texts = [prose(i, 30) + (" you grumblefink " if i % 4 == 0 else " ") + prose(i + 999, 5) for i in range(400)]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)] + [(900, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(rows, labels).where("held_out").collect()
    assert all((r["toxicity"] >= 0.7) == (r["doc_id"] % 4 == 0) for r in scored if r["doc_id"] < 900)
    assert {r["doc_id"] for r in toxicity.drop_toxic(rows, labels).collect()} >= {900, 1, 2, 3}
    unlabelled = toxicity.with_toxicity(rows, labels.limit(0)).first()
    assert 0 <= unlabelled["toxicity"] <= 1
    assert toxicity.with_toxicity(empty, labels).count() == 0


def test_language_model_scores(spark, docs, empty):
    texts = [prose(i, 50) for i in range(60)]
    training = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    both = training.withColumn("row", F.lit(1)).union(docs.select("doc_id", "text", F.lit(0)))
    both = both.select("*", F.col("text").alias("copy"), F.lit("old").alias("score"))
    counts = Counter(w.encode() for t in texts for w in t.split()) + Counter({lm.END: 60})
    total, distinct = sum(counts.values()), len(counts)
    scored = lm.score_texts(both, F.col("row") == 1).collect()
    assert len(scored) == 60 + len(odd_rows())
    for row in scored:
        tokens = [*(row["copy"] or "").encode().lower().split(), lm.END]
        base = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(t in counts for t in tokens))
        assert row["train_tokens"] == total and row["score"] < 0
    assert lm.score_texts(empty, F.lit(True)).count() == 0


def test_language_model_tells_rare_words_apart(spark):
    common = " ".join(f"c{i}" for i in range(lm.OWN_CELLS)) + " "
    # Words of each pair occur together; all words of one kind end alike. Made up for the test.
    pairs = [(f"h{i}head", f"t{i}tail") for i in range(40)]
    rows = [(True, common * 5)] * 3 + [(True, f"{a} {b}") for a, b in pairs * 4]
    rows += [(False, f"{a} {pairs[(i + k) % 40][1]}") for i, (a, _) in enumerate(pairs) for k in (0, 7)]
    scored = lm.score_texts(spark.createDataFrame(rows, "learns boolean, text string").withColumn("copy", F.col("text")), F.col("learns"))
    score = {r["copy"]: r["score"] for r in scored.where("not learns").collect()}
    assert all(score[f"{a} {b}"] > score[f"{a} {pairs[(i + 7) % 40][1]}"] + 0.5 for i, (a, b) in enumerate(pairs))


def test_few_texts_are_scored_at_a_time():
    sizes = [lm.DEALT_TOKENS // 2, 1, 5, 2 * lm.DEALT_TOKENS, *[lm.DEALT_TOKENS // 4] * 9]
    batch = pa.record_batch({"row": range(len(sizes)), "cells": [bytes(n) for n in sizes]})
    parts = list(lm.few_texts([batch, batch.slice(0, 0)]))
    assert [row for part in parts for row in part.column("row").to_pylist()] == list(range(len(sizes)))
    assert all(part.num_rows == 1 or sum(map(len, part.column("cells").to_pylist())) <= lm.DEALT_TOKENS for part in parts)


def test_words_of_large_cells_learn_from_all_texts(spark, monkeypatch):
    # Made-up words that share a cell; each occurs in one training text.
    rows = [(True, " ".join(f"c{i}" for i in range(lm.OWN_CELLS)) + " " + "c0 " * 5)] * 3
    rows += [(learns, f"a{i}ing") for i in range(200) for learns in (True, False)] + [(False, f"b{i}ing") for i in range(50)]
    texts = spark.createDataFrame(rows, "learns boolean, text string").withColumn("copy", F.col("text"))
    monkeypatch.setattr(lm, "GROUP_TOKENS", 8)
    score = {r["copy"]: r["score"] for r in lm.score_texts(texts, F.col("learns")).where("not learns").collect()}
    assert min(score[f"a{i}ing"] for i in range(200)) > max(score[f"b{i}ing"] for i in range(50))


def test_part_probabilities_add_up_to_one(spark):
    words = [f"w{i}".encode() for i in range(500)]
    held = lm.Vocabulary([], np.zeros(0), 0, 0, np.zeros(lm.CELLS))
    counts = spark.createDataFrame([(bytearray(w), i + 1) for i, w in enumerate(words)], "word binary, n long")
    prior = (*held.prior(), *lm.part_prior(counts, held, 2))
    weights = np.random.default_rng(0).normal(size=(1 << 10, lm.MEMBERS)).astype(np.float32)
    marks = (np.arange(256, dtype=np.uint32) << np.uint32(24)) + np.uint32(7)  # one word for each part of a cell
    keys = lm.context_keys(np.array([[5], [9]], np.uint32).repeat(256, axis=1))
    choices = lm.part_choices(weights, prior, keys, marks, np.full(256, lm.OWN_CELLS + 3, np.uint8))
    assert np.exp(sum(logs[np.arange(256), chosen] for _, logs, chosen in choices)).sum() == pytest.approx(1, abs=1e-4)


def test_cell_probabilities_add_up_to_one():
    weights = np.random.default_rng(0).normal(size=(1 << 10, lm.MEMBERS)).astype(np.float32)
    held = lm.Vocabulary([], np.zeros(0), 0, 0, np.arange(lm.CELLS, dtype=float))
    before = np.array([[5], [9]], np.uint32).repeat(lm.CELLS, axis=1)
    choices = list(lm.cell_choices(weights, held.prior(), lm.context_keys(before), np.arange(lm.CELLS)))
    assert np.exp(sum(logs[np.arange(lm.CELLS), chosen] for _, logs, chosen in choices)).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("distinct", [0, 1, 2, 37])
def test_word_probabilities_of_a_cell_add_up_to_one(distinct):
    rng = np.random.default_rng(distinct)
    taught = rng.zipf(1.5, 500 if distinct else 0) % max(1, distinct) + 10
    contexts = rng.integers(0, 9, (2, len(taught)))
    known = np.unique(taught)
    for context in (3, 4), (77, 3):  # seen in training and partly unseen
        asked = np.append(known, 5)  # 5 stands for every unknown word
        before = np.concatenate([contexts, np.repeat([[c] for c in context], len(asked), axis=1)], axis=1).astype(np.uint32)
        learns = np.arange(len(taught) + len(asked)) < len(taught)
        scores = lm.word_scores(np.concatenate([taught, asked]).astype(np.uint32), lm.context_keys(before), learns)
        assert np.exp(scores[~learns]).sum() == pytest.approx(1)


def halved(words, counts, taught, asked):
    """Log probability of ``asked`` (word, context) by the same choices, with plain dictionaries."""
    total = sum(counts[w] + 0.5 for w in words)
    ends = np.cumsum([counts[w] + 0.5 for w in words]) / total
    line = dict(zip(words, [0.0, *ends[:-1]]))
    result, low, high = np.log(total / (total + 0.5)), 0.0, 1.0
    while True:
        inside = [w for w in words if low <= line[w] < high]
        if len(inside) == 1:
            return result
        middle = (low + high) / 2
        upper = [w for w in inside if line[w] >= middle]
        if 0 < len(upper) < len(inside):
            mass = sum(counts[w] + 0.5 for w in upper)
            odds = np.log(mass / (sum(counts[w] + 0.5 for w in inside) - mass))
            here = [((("l", c[0]), ("s", c[1]), ("b", c)), w in upper) for w, c in taught if w in inside]
            seen = Counter(f for features, _ in here for f in features)
            weights = defaultdict(float)
            for _ in range(lm.WORD_STEPS):
                slope = defaultdict(float)
                for features, up in here:
                    wrong = up - 1 / (1 + np.exp(-odds - sum(weights[f] for f in features)))
                    for f in features:
                        slope[f] += wrong
                for f in seen:
                    weights[f] += (slope[f] - lm.PENALTY * weights[f]) / (0.75 * seen[f] + lm.PENALTY)
            word, (last, skipped) = asked
            score = odds + weights["l", last] + weights["s", skipped] + weights["b", (last, skipped)]
            result -= np.log1p(np.exp(-score if word in upper else score))
        low, high = (middle, high) if line[asked[0]] >= middle else (low, middle)


def test_word_scores_match_brute_force():
    rng = np.random.default_rng(3)
    words, contexts = rng.integers(10, 16, 60), rng.integers(1, 4, (2, 60))
    scores = lm.word_scores(words.astype(np.uint32), lm.context_keys(contexts.astype(np.uint32)), np.ones(60, bool))
    taught = [(int(w), (int(a), int(b))) for w, a, b in zip(words, *contexts)]
    counts = Counter(w for w, _ in taught)
    expected = [halved(sorted(counts), counts, taught, asked) for asked in taught]
    assert scores == pytest.approx(expected, abs=1e-6)


def test_spot_signatures(docs, empty):
    found = {r["doc_id"]: r["fingerprint"] for r in spot_signatures.with_fingerprint(docs).collect()}
    assert found[0] == found[1] == "" and found[3] == found[4] != "" and found[6] == found[7]
    prints = sorted(set(found.values()) - {""})
    sets = {p: set(spot_signatures.signature_set(p).tolist()) for p in prints}
    alike = {(a, b) for a in prints for b in prints if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    pairs = spot_signatures.near_duplicate_pairs(spot_signatures.with_fingerprint(docs)).collect()
    assert {(r["a"], r["b"]) for r in pairs} == alike != set()
    assert spot_signatures.with_fingerprint(empty).count() == 0


def test_spot_signatures_cover_texts_of_any_language(spark):
    # Invented words: a language of its own, and a table without common words.
    rng = np.random.default_rng(3)
    running = [" ".join(w for k in rng.integers(0, 5000, 60) for w in (f"wort{k}", "ja", "ne")[: 1 + k % 3]) for _ in range(50)]
    table = [f"cell{k}" for k in range(300)]
    late = table[:200] + [f"other{k}" for k in range(100)]
    short = ["one two three", "one two four"]
    rows = [(t,) for t in [*running, " ".join(table), " ".join(late), *short, "ja ne " * 200, "ja ne " * 200 + "ja ja"]]
    docs = spark.createDataFrame(rows, "text string")
    assert {zlib.crc32(b"ja"), zlib.crc32(b"ne")} <= set(spot_signatures.common_words(docs).tolist())
    found = {r["text"]: spot_signatures.signature_set(r["fingerprint"]) for r in spot_signatures.with_fingerprint(docs).collect()}
    assert len(found[" ".join(table)]) >= 300 / spot_signatures.WINDOW
    assert 0.3 < spot_signatures.jaccard(found[" ".join(table)], found[" ".join(late)]) < 0.7
    assert spot_signatures.jaccard(found[short[0]], found[short[1]]) < 1
    assert spot_signatures.jaccard(found[rows[-2][0]], found[rows[-1][0]]) < 1


def test_only_maximal_conversations_are_rendered(spark):
    turns = [("user", "hi"), ("assistant", None), (None, "more"), ("assistant", "done")]
    logged = {1: turns[:2], 2: turns, 3: turns[:3], 4: turns, 5: [("user", "other")], 6: turns[1:]}
    rows = [(i, k, role, text) for i, said in logged.items() for k, (role, text) in enumerate(said)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in format_conversations(table).collect()}
    assert {i: r["n_turns"] for i, r in found.items()} == {2: 4, 5: 1, 6: 3}
    assert found[5]["text"] == "<|im_start|>user\nother<|im_end|>\n"
    assert "<|im_start|>unknown\nmore<|im_end|>" in found[2]["text"]
    assert format_conversations(table.limit(0)).count() == 0


def test_transcripts_match_brute_force(spark):
    """Made-up conversations of few turns, so that many begin alike; some lack ids, roles or texts."""
    rng = np.random.default_rng(8)
    logged = {c: [("user", "assistant", None)[i % 3] for i in range(rng.integers(1, 5))] for c in [None, *range(80)]}
    logged = {c: [(i, role, ("a", "b<|im_end|>", "", None)[rng.integers(0, 4)]) for i, role in enumerate(roles)] for c, roles in logged.items()}
    rows = [(c, *turn, "extra") for c, turns in logged.items() for turn in turns]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_turns string"))
    expected = {}
    for c, turns in sorted(logged.items(), key=lambda item: 99 if item[0] is None else item[0], reverse=True):
        if not any(len(other) > len(turns) and other[: len(turns)] == turns for other in logged.values()):
            expected[tuple(turns)] = c  # of equal ones the smallest id stays
    written = {
        (c, len(turns), "".join(f"<|im_start|>{r or 'unknown'}\n{(t or '').replace('<|im_', '<| im_')}<|im_end|>\n" for _, r, t in turns))
        for turns, c in expected.items()
    }
    assert {tuple(r) for r in found.collect()} == written and found.count() == len(written)
