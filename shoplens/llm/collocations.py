"""Phrase collocations: word sequences that occur more often together than their parts apart.

Phrase counts are read from a suffix tree that is cut at the longest phrase and built in
pieces that fit in memory:

1. Spark counts the words, then the two-word prefixes made of frequent words. Prefixes that
   are too rare to begin a phrase are left out from here on.
2. The other prefixes are put into groups, each with about as many suffixes as the memory
   budget allows; a prefix with more than that is spread over several groups by its next word.
3. A last run over the text sends each suffix, cut at the longest phrase and at the first
   rare prefix inside it, to the group of its own prefix. There the sorted suffixes are the
   leaves of a subtree, and the total of the leaves under a node is the count of its phrase.

Tasks add up equal suffixes before they send them, and read their group as a sorted stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import stored, whole_text
from shoplens.llm.words import BASE, byte_table, mixed, numbered, slices, word_hashes
from shoplens.sources.tables import read_source

MAX_WORDS, MIN_COUNT, TOP = 4, 30, 2000
SCALE = 2_000_000
#: Percent of a phrase's occurrences that lie in a longer one, from which on only that one counts.
CONTAINED = 80
#: Suffixes in a group.
GROUP_SUFFIXES = 1_000_000
#: Most words or prefixes (12 bytes each) that are sent to the executors. With more, none is left out
#: as rare before the suffixes are counted, and suffixes are grouped by key alone.
MOST_PREFIXES = 8_000_000
MARK = b"\xff"  # no UTF-8 text has this byte
TO_PIECES = byte_table(b"\t", b".,;:!?\n\x0b\x0c\r", MARK[0])
TEXT_BYTES = 1 << 20
#: Most rows that a task hands to Spark at a time.
BATCH_ROWS = 1 << 16


class Slice:
    """Some texts of one language as numbered words, with marks between the pieces.

    Every word and every pair of words has a 64-bit key, the same in all tasks; keys of
    different languages differ.
    """

    def __init__(self, lang: str, texts: list[bytes]):
        split = [[*text.translate(TO_PIECES).replace(MARK, b" \xff ").split(), MARK] for text in texts]
        self.lang = lang
        self.words, self.distinct = numbered(split)
        self.mark = self.distinct.index(MARK).as_py()
        self.word_keys = mixed(word_hashes(self.distinct) ^ word_hashes(pa.array([lang.encode()], pa.binary())))
        self.next_keys = self.word_keys[np.r_[self.words[1:], self.mark]]
        self.prefixes = mixed(self.word_keys[self.words] * BASE + self.next_keys)
        inside = self.words != self.mark
        self.pairs = inside & np.r_[inside[1:], False]


class Known:
    """A set of keys, or all keys if there are too many to hold."""

    def __init__(self, keys: np.ndarray | None):
        self.keys = keys

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is in the set, and its place."""
        if self.keys is None or not len(self.keys):
            return np.full(len(keys), self.keys is None), np.zeros(len(keys), int)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[place] == keys, place


class PrefixGroups(Known):
    """The group of each frequent prefix: consecutive keys share one until it is full."""

    def __init__(self, keys: np.ndarray | None, counts: np.ndarray | None, total: int, budget: int):
        order = None if keys is None else np.argsort(keys)
        super().__init__(None if keys is None else keys[order])
        self.n_groups = 1 + total // budget
        self.bounds = None if keys is None else np.r_[0, np.cumsum(counts[order]) // budget].astype(np.int32)

    def group(self, prefixes: np.ndarray, places: np.ndarray, third: np.ndarray) -> np.ndarray:
        """Groups by prefix; one that fills several is spread over them by its third word."""
        if self.keys is None:
            return (prefixes % np.uint64(self.n_groups)).astype(np.int32)
        first, last = self.bounds[places], self.bounds[places + 1]
        return first + (third % (last - first + 1).astype(np.uint64)).astype(np.int32)


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            own = batch.column("text").filter(pc.equal(langs.indices, number))
            texts = own.cast(pa.binary()).to_pylist()
            for start, end in slices(texts, TEXT_BYTES):
                yield Slice(lang, texts[start:end])


def in_batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, rows.num_rows, BATCH_ROWS):
        yield rows.slice(start, BATCH_ROWS)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's count, and one of all words without a ``word``."""
    for part in text_slices(batches):
        counts = np.bincount(part.words, minlength=len(part.distinct))
        counts[part.mark] = 0
        words = np.flatnonzero(counts)
        yield from in_batches(pa.record_batch(
            [
                pa.array([part.lang] * (len(words) + 1), pa.string()),
                pa.concat_arrays([part.distinct.take(pa.array(words)).cast(pa.string()), pa.nulls(1, pa.string())]),
                pa.array(np.r_[part.word_keys[words], np.uint64(0)].view(np.int64)),
                pa.array(np.r_[counts[words], counts.sum()]),
            ],
            ["lang", "word", "key", "n"],
        ))


def count_prefixes(batches: Iterator[pa.RecordBatch], words: Known) -> Iterator[pa.RecordBatch]:
    """Counts of two-word prefixes of frequent words, by key."""
    for part in text_slices(batches):
        frequent = words.find(part.word_keys)[0][part.words]
        keys, n = np.unique(part.prefixes[part.pairs & frequent & np.r_[frequent[1:], False]], return_counts=True)
        yield from in_batches(pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"]))


def cut_suffixes(part: Slice, groups: PrefixGroups, max_words: int) -> pa.RecordBatch | None:
    """Distinct suffixes that begin with a frequent prefix, with their counts and groups."""
    alive, place = groups.find(part.prefixes)
    alive &= part.pairs
    at = np.flatnonzero(alive)
    if not len(at):
        return None
    none = len(part.distinct)  # stands for a word that is not there
    columns, going = [part.words[at], part.words[at + 1]], np.ones(len(at), bool)
    for k in range(2, max_words):
        going = going & alive[np.minimum(at + k - 1, len(alive) - 1)]
        columns.append(np.where(going, part.words[np.minimum(at + k, len(alive) - 1)], none))
    order = np.lexsort(columns[::-1])
    ranked = np.stack([c[order] for c in columns])
    starts = np.flatnonzero(np.r_[True, (ranked[:, 1:] != ranked[:, :-1]).any(axis=0)])
    chosen = at[order][starts]
    third = part.next_keys[np.minimum(chosen + 1, len(alive) - 1)]
    names = pa.concat_arrays([part.distinct, pa.array([b""], pa.binary())])
    return pa.record_batch(
        [
            pa.array(groups.group(part.prefixes[chosen], place[chosen], third)),
            pa.array([part.lang] * len(starts), pa.string()),
            *[names.take(pa.array(c[starts])).cast(pa.string()) for c in ranked],
            pa.array(np.diff(np.r_[starts, len(order)])),
        ],
        ["group", "lang", *word_columns(max_words), "n"],
    )


def word_columns(max_words: int) -> list[str]:
    return [f"w{k}" for k in range(1, max_words + 1)]


def subtree_totals(max_words: int, min_count: int):
    """Node totals of sorted suffixes, batch by batch.

    A node that may go on in another batch, or another group, is given whatever its total.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            leaves = batch.column("n").to_numpy()
            columns = [batch.column(c) for c in ("lang", *word_columns(max_words))]
            changed = np.zeros(len(leaves), bool)
            changed[0] = True
            for size, column in enumerate(columns):
                changed[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
                if size < 2:
                    continue
                starts = np.flatnonzero(changed)
                sums = np.add.reduceat(leaves, starts)
                given = (sums >= min_count) | (starts == 0) | (starts == starts[-1]) | (size == 2)
                there = pc.not_equal(column.take(pa.array(starts)), "").to_numpy(zero_copy_only=False)
                rows = pa.array(starts[given & there])
                phrase = pc.binary_join_element_wise(*[c.take(rows) for c in columns[1 : size + 1]], " ")
                yield pa.record_batch(
                    [columns[0].take(rows), phrase, pa.array(np.full(len(rows), size, np.int32)), pa.array(sums[given & there])],
                    ["lang", "phrase", "size", "n"],
                )

    return totals


def keys_of(df: DataFrame) -> np.ndarray:
    return df.toArrow().column("key").to_numpy().view(np.uint64)


def phrase_counts(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    lang_col: str = "lang",
    text_col: str = "text",
    group_suffixes: int = GROUP_SUFFIXES,
    most_prefixes: int = MOST_PREFIXES,
) -> DataFrame:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times in a language.

    Columns ``lang``, ``phrase`` (space-joined), ``size`` (its words) and ``n``. Each
    language also has a row of size 0 with all its words. Phrases lie between the marks
    . , ; : ! ? and line ends; words are parted by spaces and tabs; A-Z count as a-z.
    Null texts have no words, and texts without a language belong to ``und``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), whole_text(text_col).alias("text"))
    words = texts.mapInArrow(count_words, "lang string, word string, key long, n long")
    words = words.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    words = stored(words.where((F.col("n") >= min_count) | F.col("word").isNull()), "word-counts")
    frequent = words.where("word is not null").select("key")
    few = frequent.count() <= most_prefixes
    known = spark.sparkContext.broadcast(Known(np.sort(keys_of(frequent)) if few else None))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_prefixes(batches, known.value)

    prefixes = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    prefixes = stored(prefixes.where(F.col("n") >= min_count), "prefix-counts")
    size, total = prefixes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if size <= most_prefixes:
        live = prefixes.toArrow()
        counts = live.column("n").to_numpy()
        groups = PrefixGroups(live.column("key").to_numpy().view(np.uint64), counts, total, group_suffixes)
    else:
        groups = PrefixGroups(None, None, total, group_suffixes)
    shared = spark.sparkContext.broadcast(groups)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            suffixes = cut_suffixes(part, shared.value, max_words)
            if suffixes is not None:
                yield from in_batches(suffixes)

    names = word_columns(max_words)
    suffixes = texts.mapInArrow(send, f"group int, lang string, {', '.join(f'{c} string' for c in names)}, n long")
    nodes = (
        suffixes.repartition(groups.n_groups, "group")
        .sortWithinPartitions("lang", *names)
        .mapInArrow(subtree_totals(max_words, min_count), "lang string, phrase string, size int, n long")
    )
    phrases = nodes.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    singles = words.select(
        "lang", F.coalesce("word", F.lit("")).alias("phrase"), F.when(F.col("word").isNull(), 0).otherwise(1).alias("size"), "n"
    )
    return phrases.union(singles)


def part_of(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(phrases: DataFrame, top: int = TOP, scale: int = SCALE, contained: int = CONTAINED) -> DataFrame:
    """The strongest phrases of each language, from the result of :func:`phrase_counts`.

    A phrase of count ``a`` is cut in two; with ``l`` and ``r`` the counts of the parts,
    the cut scores ``scale * a / (l + r)``, rounded down, and the weakest cut counts (the
    first among equals). Phrases with at least ``contained`` percent of their occurrences inside
    one longer phrase are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.
    """
    phrases = stored(phrases, "phrases")
    words = F.split("phrase", " ")
    candidates = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = candidates.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", part_of(words, F.lit(1), F.col("k"))).withColumn(
        "rest", part_of(words, F.col("k") + 1, F.col("size") - F.col("k"))
    )
    for name, count in (("first", "l"), ("rest", "r")):
        parts = phrases.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
        cuts = cuts.join(parts, ["lang", name])
    score = F.expr(f"(cast(a as decimal(20, 0)) * {scale}) div (cast(l as decimal(20, 0)) + r)").alias("score")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda m: F.transform(F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: part_of(words, i, m)),
        )
    )
    longer = candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= contained * F.col("a"), F.lit(False))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = (
        weakest.join(longer, ["lang", "phrase"], "left")
        .where(~covered)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
    )
    sizes = phrases.where("size = 0").select("lang", F.col("n"))
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language of the documents table."""
    return collocations(phrase_counts(read_source(spark, root, "documents")))
