"""Spelling variants: words one edit apart, each led back to its common spelling.

Every word of the corpus vocabulary generates its neighbourhood: all deletions and
replacements of one character (insertions are deletions seen from the other word). The
edits are looked up in Bloom filters of the vocabulary, one for each word length, which
all tasks hold; each filter is blocked, so a lookup reads one 64-bit word. Only edits that
a filter lets through become rows, and a join with the vocabulary removes the false ones.

The filters are sent in rounds of bounded size: a round covers the words whose hash falls
to it, so a larger vocabulary takes more rounds, not larger broadcasts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import lower_ascii, stored, whole_text
from shoplens.llm.words import BASE, mixed

#: Lower-case letters of a Latin alphabet with its accented ones; capitals A-Z are lower-cased first.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
RUN = "[A-Za-zÀ-ÿ]"
MIN_LETTERS, MIN_COUNT, DOMINANCE = 6, 5, 5
BITS_PER_WORD = 24
#: Most bytes of filters that are sent to the executors at a time.
ROUND_BYTES = 32 << 20
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def vocabulary(
    docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of enough letters that occur often enough.

    Words are whole runs of letters with A-Z lower-cased. Null texts have none.
    """
    words = F.regexp_extract_all(lower_ascii(whole_text(text_col)), F.lit(f"({RUN}{{{min_letters},}})"))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


# -- hashes that follow an edit without reading the whole word ---------------------------
def powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, BASE)])


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word length: the places of such words, and their code points as a matrix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        places = np.flatnonzero(lengths == length)
        text = "".join([words[i] for i in places])
        yield places, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, length)


def terms(points: np.ndarray) -> np.ndarray:
    return mixed(points.astype(np.uint64) + BASE) * powers(points.shape[1])


class LengthFilters:
    """Blocked Bloom filters, by word length, of the vocabulary words that fall to one round."""

    def __init__(self, blocks: dict[int, int], turn: int, rounds: int):
        self.turn, self.rounds = turn, rounds
        self.blocks = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash and the bits that stand for it there."""
        keys = mixed(hashes)
        block = ((keys >> np.uint64(32)) * np.uint64(len(self.blocks[length]))) >> np.uint64(32)
        bits = np.zeros(len(keys), np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63))
        return block.astype(np.int64), bits

    def mine(self, hashes: np.ndarray) -> np.ndarray:
        return mixed(hashes ^ BASE) % np.uint64(self.rounds) == self.turn

    def passed(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Places of the hashes that may belong to a word of this length."""
        if length not in self.blocks:
            return np.zeros(0, np.int64)
        block, bits = self.place(hashes, length)
        found = np.flatnonzero(self.blocks[length][block] & bits == bits)
        return found if self.rounds == 1 else found[self.mine(hashes[found])]


def edits(points: np.ndarray, filters: LengthFilters, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of equally long words that pass the filters: the word's row, and the edited code points.

    Of two words that differ in one character, only the one with the smaller character
    makes the edit; of equal characters side by side only the first is deleted. So
    every pair of words appears once.
    """
    length = points.shape[1]
    parts = terms(points)
    whole = parts.sum(axis=1, dtype=np.uint64)
    before = np.cumsum(parts, axis=1, dtype=np.uint64) - parts
    scale = powers(length)
    values = mixed(letters.astype(np.uint64) + BASE)
    for i in range(length):
        hashes = ((whole - parts[:, i])[:, None] + values * scale[i]).ravel()
        found = filters.passed(hashes, length)
        row, letter = found // len(letters), letters[found % len(letters)]
        larger = letter > points[row, i]
        edited = points[row[larger]]
        edited[:, i] = letter[larger]
        yield row[larger], edited
        if length > 1:
            first = np.flatnonzero(points[:, i] != points[:, i - 1]) if i else np.arange(len(points))
            shorter = before[first, i] + (whole[first] - before[first, i] - parts[first, i]) * INVERSE
            row = first[filters.passed(shorter, length - 1)]
            yield row, np.delete(points[row], i, axis=1)


def length_filters(words: DataFrame, rounds: int, turn: int, blocks: dict[int, int]) -> LengthFilters:
    """Fill the filters of one round; Spark adds up the bits of each block."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = LengthFilters(blocks, turn, rounds)
        for batch in batches:
            for _, points in by_length(batch.column("word").to_pylist()):
                length = points.shape[1]
                hashes = terms(points).sum(axis=1, dtype=np.uint64)
                block, bits = filters.place(hashes[filters.mine(hashes)], length)
                yield pa.record_batch(
                    [pa.array(np.full(len(block), length)), pa.array(block), pa.array(bits.view(np.int64))],
                    ["length", "block", "bits"],
                )

    set_ = words.select("word").mapInArrow(set_bits, "length long, block long, bits long")
    rows = set_.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (rows.column(c).to_numpy() for c in ("length", "block", "bits"))
    filters = LengthFilters(blocks, turn, rounds)
    for size in blocks:
        own = length == size
        filters.blocks[size][block[own]] = bits[own].view(np.uint64)
    return filters


def near_words(words: DataFrame, letters: str = LETTERS, round_bytes: int = ROUND_BYTES) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for all words that are one edit apart, in both directions.

    ``words`` has distinct words and their counts ``n``, stored. Replacements and
    insertions are found for characters in ``letters``.
    """
    spark = words.sparkSession
    counted = words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words")).collect()
    blocks = {row["length"]: row["words"] * BITS_PER_WORD // 64 + 1 for row in counted if row["length"]}
    rounds = 1 + 8 * sum(blocks.values()) // round_bytes
    blocks = {length: n // rounds + 1 for length, n in blocks.items()}
    alphabet = np.array(sorted(set(map(ord, letters))), np.uint32)
    found = []
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(length_filters(words, rounds, turn, blocks))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for places, points in by_length(batch.column("word").to_pylist()):
                    for row, edited in edits(points, shared.value, alphabet):
                        own = batch.take(pa.array(places[row]))
                        text = edited.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
                        size = edited.shape[1]
                        near = [text[i : i + size] for i in range(0, len(text), size)]
                        yield pa.record_batch([*own.columns, pa.array(near, pa.string())], ["word", "n", "near"])

        found.append(words.select("word", "n").mapInArrow(probe, "word string, n long, near string"))
    passed = reduce(DataFrame.union, found)
    once = passed.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    pair = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return once.select(F.inline(F.array(pair, back)))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word; ``root`` is the last. Each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left"), "spelling-roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE, letters: str = LETTERS) -> DataFrame:
    """Group the words of a vocabulary under their common spellings.

    ``words`` has distinct words and their counts ``n``. Two words are near if one
    character inserted, deleted or replaced turns one into the other. Returns for each word:
    ``form``, its most frequent near word (the first in code-point order among equals)
    if that occurs at least ``dominance`` times as often, else null; ``root``, where
    following the forms ends (the word itself without a form); ``n``; ``n_near``, its near
    words; and ``form_n``, the count of its form. An empty vocabulary gives no rows.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, letters).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= dominance * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(leads, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
