"""Maximum-entropy language model with hashed features and a class-factored softmax.

Each word belongs to a cell and each cell to a class. Frequent words have cells of their
own; the others share cells by their last letters. The model gives the probability of the
next class, of the cell within that class, and of the word within that cell. All three
depend on the words before it: the last word, the one before (a skip) and both together.

Classes and cells are few and every token takes part in them. Their weights fill a table
of fixed size, which tasks move by gradient steps over their own texts; the moves are
averaged between passes. Words within a cell grow with the texts. A cell's words need only
the tokens that fall into the cell, so Spark brings these together, and each cell is
trained and scored in its own group. There the words are halved again and again, so that a
word's probability is a product of choices between two halves, however many words there are.
A cell with more tokens than one group can hold is first divided by word into parts, which
are chosen like classes and cells. So every weight is learnt from all texts that bear on it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import id_checksum, stored, whole_text
from shoplens.llm.words import BASE, mixed, numbered, slices, word_hashes
from shoplens.sources.tables import read_source

CLASSES = MEMBERS = 16
CELLS = CLASSES * MEMBERS
#: Cells of frequent words; the rest is for other words by their ending, and one for the text's end.
OWN_CELLS = 190
#: The table of weights for classes and cells has two to this power rows.
CELL_BITS = 18
#: Passes over the training texts for classes and cells, and tokens in one gradient step.
PASSES, STEP_TOKENS, RATE = 1, 8192, 0.3
#: Gradient steps for the words of a cell, and the pull of their weights towards zero.
WORD_STEPS, PENALTY = 2, 1.0
#: Tokens of a cell that are trained together; if there are more, cells are divided into parts by word.
GROUP_TOKENS = 4_000_000
#: Tokens that one task learns from before it sends its weights, if there are more than the cores can share.
TASK_TOKENS = 1 << 26
#: Tokens, at most about so many unless one text has more, whose groups or cell scores a task works out at a time.
DEALT_TOKENS = 1 << 18
#: Parts in which the moved weights travel.
PARTS = 32
#: Most frequent words, at most so many, whose counts every task holds; those of rarer words are joined.
HELD_WORDS = 100_000
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
#: Stands for the end of a text; no word is empty.
END = b""
FOLDS = 5


def ending_cell(word: bytes) -> int:
    """Cell of a word that has none of its own."""
    tail = int.from_bytes(word[-3:], "big") * 2654435761 & 0xFFFFFFFF
    return OWN_CELLS + tail % (CELLS - 1 - OWN_CELLS)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n`` over all texts; each text also ends once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(text.as_py().lower().split())
            counts[END] += batch.num_rows
            if len(counts) >= COUNTED_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                counts = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    partial = texts.mapInArrow(count, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


@dataclass
class Vocabulary:
    """Frequent words with their counts and cells, and totals over all words."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    cell_tokens: np.ndarray

    def __post_init__(self) -> None:
        self.index = {word: i for i, word in enumerate(self.words)}
        own = [w for w in self.words if w != END][:OWN_CELLS]
        self.own = {w: i for i, w in enumerate(own)} | {END: CELLS - 1}

    def cell(self, word: bytes) -> int:
        found = self.own.get(word)
        return ending_cell(word) if found is None else found

    def prior(self) -> tuple[np.ndarray, np.ndarray]:
        """Log share of each class, and of each cell within its class, whatever the context."""
        share = (self.cell_tokens + 0.5).reshape(CLASSES, MEMBERS)
        by_class = share.sum(axis=1)
        return np.log(by_class / by_class.sum()).astype(np.float32), np.log(share / by_class[:, None]).astype(np.float32)


def part_of(marks: np.ndarray, depth: int) -> np.ndarray:
    """Number of each word's part, if every cell is divided ``depth`` times into ``MEMBERS`` parts."""
    return marks.astype(np.int64) * MEMBERS**depth >> 32


def part_depth(held: Vocabulary) -> int:
    """How often shared cells must be divided so that a part has ``GROUP_TOKENS`` tokens or fewer on average."""
    depth, most = 0, held.cell_tokens[OWN_CELLS:-1].max()
    while most > GROUP_TOKENS * MEMBERS**depth:
        depth += 1
    return depth


def part_prior(counts: DataFrame, held: Vocabulary, depth: int) -> list[np.ndarray]:
    """For each division of the cells, the log share of each part, whatever the context."""
    if not depth:
        return []
    size = CELLS * MEMBERS**depth

    def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.zeros(size, np.int64)
        for batch in batches:
            words = batch.column(0)
            cells = np.array([held.cell(w) for w in words.to_pylist()], np.int64)
            parts = cells * MEMBERS**depth + part_of(word_marks(words), depth)
            tokens += np.bincount(parts, batch.column(1).to_numpy(), size).astype(np.int64)
        found = np.flatnonzero(tokens)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(tokens[found])], ["part", "tokens"])

    share = np.full(size, 0.5)
    for part, tokens in counts.mapInArrow(by_part, "part long, tokens long").groupBy("part").sum("tokens").collect():
        share[part] += tokens
    prior = []
    for _ in range(depth):
        share = share.reshape(-1, MEMBERS)
        whole = share.sum(axis=1)
        prior.insert(0, np.log(share / whole[:, None]).astype(np.float32))
        share = whole
    return prior


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Take the most frequent words to the driver, and totals of all words by cell."""
    level = F.floor(F.log2("n") * 16)
    least, room = 0, HELD_WORDS
    for found, words in sorted(counts.groupBy(level).count().collect(), reverse=True):
        room -= words
        if room < 0:
            least = found + 1
            break
    top = sorted(((-n, bytes(word)) for word, n in counts.where(level >= least).collect()))
    held = Vocabulary([w for _, w in top], np.array([-n for n, _ in top], np.int64), 0, 0, np.zeros(CELLS))

    def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, distinct = np.zeros(CELLS), np.zeros(CELLS)
        for batch in batches:
            cells = [held.cell(w) for w in batch.column(0).to_pylist()]
            tokens += np.bincount(cells, batch.column(1).to_numpy(), CELLS)
            distinct += np.bincount(cells, minlength=CELLS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(CELLS), pa.int64()), pa.array(tokens.astype(int)), pa.array(distinct.astype(int))], ["cell", "tokens", "words"]
        )

    totals = counts.mapInArrow(by_cell, "cell long, tokens long, words long").groupBy("cell").sum("tokens", "words").collect()
    for cell, tokens, distinct in totals:
        held.cell_tokens[cell] = tokens
        held.distinct += distinct
    held.tokens = int(held.cell_tokens.sum())
    return held


READ = {
    "n_tokens": pa.int64(), "n_held": pa.int64(), "held_score": pa.float64(),
    "rare": pa.list_(pa.binary()), "marks": pa.binary(), "cells": pa.binary(),
}


def word_marks(words: pa.Array) -> np.ndarray:
    """A 32-bit hash of each word."""
    return (word_hashes(words) >> np.uint64(32)).astype(np.uint32)


def read_texts(texts: list[bytes], held: Vocabulary) -> Iterator[tuple]:
    """For each text what ``READ`` names: sizes, words whose counts are not held, and its tokens.

    A token is a 32-bit hash of its word (``marks``) and its cell.
    """
    logs = np.append(np.log10(held.counts + 0.5), 0.0)
    for start, end in slices(texts):
        split = [text.lower().split() + [END] for text in texts[start:end]]  # of bytes, this lower-cases A-Z only
        numbers, distinct = numbered(split)
        words = distinct.to_pylist()
        index = np.array([held.index.get(w, -1) for w in words])[numbers]
        cells = np.array([held.cell(w) for w in words], np.uint8)[numbers]
        marks = word_marks(distinct)[numbers]
        at = 0
        for tokens in split:
            own = slice(at, at := at + len(tokens))
            rare = [tokens[i] for i in np.flatnonzero(index[own] < 0)]
            yield len(tokens), len(tokens) - len(rare), logs[index[own]].sum(), rare, marks[own].tobytes(), cells[own].tobytes()


def words_before(marks: np.ndarray) -> np.ndarray:
    """Marks of the last word and of the one before it, for each token of whole texts in a row.

    The end of a text has mark 0, and a text begins after two ends.
    """
    before = np.concatenate([np.zeros(2, np.uint32), marks])
    last = before[1:-1]
    return np.stack([last, np.where(last == 0, np.uint32(0), before[:-2])])


def context_keys(before: np.ndarray) -> np.ndarray:
    """Hashes of the last word, the skipped word and both."""
    last, skipped = before.astype(np.uint64)
    return mixed(np.stack([last + np.uint64(1), skipped + np.uint64(1 << 33), (last << np.uint64(32) | skipped) * BASE + np.uint64(3)]))


def feature_rows(keys: np.ndarray, choice: np.ndarray | int, bits: int) -> np.ndarray:
    """Rows, in a table of ``2 ** bits``, of the contexts' features for one choice each."""
    return ((keys ^ mixed(np.asarray(choice, np.uint64) * BASE)) * BASE >> np.uint64(64 - bits)).astype(np.int64)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    return scores - np.log(np.exp(scores) @ np.ones((scores.shape[-1], 1), scores.dtype))


def cell_choices(weights: np.ndarray, prior: tuple, keys: np.ndarray, cells: np.ndarray) -> Iterator[tuple]:
    """Both choices that lead to each token's cell: weight rows, log probabilities and what was chosen."""
    classes, members = np.divmod(cells.astype(np.int64), MEMBERS)
    bits = len(weights).bit_length() - 1
    for choice, start, chosen in ((0, prior[0], classes), (classes + 1, prior[1][classes], members)):
        rows = feature_rows(keys, choice, bits)
        yield rows, log_softmax(sum(weights.take(r, axis=0) for r in rows) + start), chosen


def in_shared_cell(cells: np.ndarray) -> np.ndarray:
    """Numbers of the tokens whose cell has several words."""
    return np.flatnonzero((cells >= OWN_CELLS) & (cells < CELLS - 1))


def part_choices(weights: np.ndarray, prior: tuple, keys: np.ndarray, marks: np.ndarray, cells: np.ndarray) -> Iterator[tuple]:
    """The choices that lead from tokens' cells to their words' parts, in the form of :func:`cell_choices`."""
    bits, node = len(weights).bit_length() - 1, cells.astype(np.int64)
    for depth, start in enumerate(prior[2:], 1):
        chosen = part_of(marks, depth) % MEMBERS
        rows = feature_rows(keys, node + (depth << 40), bits)
        yield rows, log_softmax(sum(weights.take(r, axis=0) for r in rows) + start[node]), chosen
        node = node * MEMBERS + chosen


def token_choices(weights: np.ndarray, prior: tuple, marks: np.ndarray, cells: np.ndarray) -> Iterator[tuple]:
    """Every choice that leads to the group of a word, for a few tokens at a time, after the tokens' numbers."""
    before = words_before(marks)
    for at in range(0, len(cells), STEP_TOKENS):
        some = slice(at, at + STEP_TOKENS)
        keys = context_keys(before[:, some])
        for choice in cell_choices(weights, prior, keys, cells[some]):
            yield some, *choice
        shared = in_shared_cell(cells[some])
        if len(shared):
            for choice in part_choices(weights, prior, keys[:, shared], marks[some][shared], cells[some][shared]):
                yield at + shared, *choice


def cell_scores(weights: np.ndarray, prior: tuple, marks: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Log probability of each token's cell, and of the word's part in it, after its context."""
    scores = np.zeros(len(cells))
    for some, _, logs, chosen in token_choices(weights, prior, marks, cells):
        scores[some] += logs[np.arange(len(chosen)), chosen]
    return scores


def climb(weights: np.ndarray, squares: np.ndarray, prior: tuple, marks: np.ndarray, cells: np.ndarray) -> None:
    """Move the weights along the gradient of some texts' log probability, a step at a time."""
    for _, rows, logs, chosen in token_choices(weights, prior, marks, cells):
        wrong = -np.exp(logs)
        wrong[np.arange(len(chosen)), chosen] += 1
        flat = rows.ravel()
        order = np.argsort(flat)
        flat = flat[order]
        first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
        moved = flat[first]
        slope = np.add.reduceat(wrong.take(order % len(chosen), axis=0), first)
        squares[moved] += np.einsum("ij,ij->i", slope, slope)
        weights[moved] += RATE * slope / np.sqrt(squares[moved] + 1e-12)[:, None]


def whole_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Marks and cells of all texts of a batch in a row."""
    marks, cells = (b"".join(batch.column(c).to_pylist()) for c in ("marks", "cells"))
    return np.frombuffer(marks, np.uint32), np.frombuffer(cells, np.uint8)


def few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with at most about ``DEALT_TOKENS`` tokens at a time, as work on tokens takes far more room than texts."""
    for batch in batches:
        for start, end in slices(batch.column("cells").to_pylist(), DEALT_TOKENS):
            yield batch.slice(start, end - start)


def average_moves(moves: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the moves of each row of weights over the tasks that moved it."""
    total, tasks = 0.0, 0
    for batch in moves:
        part = batch.column("part")[:1]
        for move in batch.column("weights"):
            move = np.frombuffer(move.as_py(), np.float32).reshape(-1, MEMBERS)
            total, tasks = total + move, tasks + move.any(axis=1)
    mean = (total / np.maximum(tasks, 1)[:, None]).astype(np.float32)
    yield pa.RecordBatch.from_arrays([part, pa.array([mean.tobytes()], pa.binary())], ["part", "weights"])


def train_cells(tokens: DataFrame, prior: tuple, n_tokens: int) -> np.ndarray:
    """Fit the weights of classes and cells to all texts of ``tokens`` (``marks``, ``cells``)."""
    spark = tokens.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, n_tokens // TASK_TOKENS)
    weights = np.zeros((1 << CELL_BITS, MEMBERS), np.float32)
    for _ in range(PASSES):
        sent = spark.sparkContext.broadcast(weights)

        def move(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            moved, squares = sent.value.copy(), np.zeros(len(sent.value), np.float32)
            for batch in batches:
                climb(moved, squares, prior, *whole_texts(batch))
            moved -= sent.value
            parts = [part.tobytes() for part in np.split(moved, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "weights"])

        moves = tokens.coalesce(tasks).mapInArrow(move, "part int, weights binary")
        means = moves.groupBy("part").applyInArrow(average_moves, "part int, weights binary").collect()  # of fixed size
        sent.destroy()
        for part, mean in means:
            rows = len(weights) // PARTS
            weights[part * rows : (part + 1) * rows] += np.frombuffer(mean, np.float32).reshape(-1, MEMBERS)
    return weights


def word_scores(words: np.ndarray, keys: np.ndarray, learns: np.ndarray) -> np.ndarray:
    """Log probability of each word of one cell after its context, by a model of the tokens that ``learns`` marks.

    The known words lie on a line, each with a stretch as long as its smoothed count. Halving
    the line until every word is alone gives the choices that lead to it. All words that
    the model does not know count as one.
    """
    known, counts = np.unique(words[learns], return_counts=True)
    mass = np.cumsum(counts + 0.5)
    total = (mass[-1] if len(known) else 0.0) + 0.5
    scores = np.full(len(words), np.log(0.5 / total))
    if not len(known):
        return scores
    place = np.minimum(np.searchsorted(known, words), len(known) - 1).astype(np.int32)
    seen = np.flatnonzero(known[place] == words).astype(np.int32)
    scores[seen] = np.log(mass[-1] / total)
    edges = np.concatenate([[0.0], mass])
    width = 1 << 40
    codes = (edges[:-1] / edges[-1] * width).astype(np.int64)
    level = 0
    while width > 1 and len(seen):
        start = codes & -width
        low, middle, high = (np.searchsorted(codes, start + step) for step in (0, width // 2, width))
        seen = seen[(high - low > 1)[place[seen]]]
        split = (middle > low) & (high > middle)
        tokens = seen[split[place[seen]]]
        word, bits = place[tokens], max(10, len(tokens).bit_length())
        odds = np.zeros(len(known))
        odds[split] = np.log((edges[high] - edges[middle])[split] / (edges[middle] - edges[low])[split])
        choice, rows = low * 64 + level, np.empty((len(keys), len(tokens)), np.int32)
        for at in range(0, len(tokens), STEP_TOKENS):  # few at a time, as hashes take more room than rows
            some = slice(at, at + STEP_TOKENS)
            rows[:, some] = feature_rows(keys.take(tokens[some], axis=1), choice[word[some]], bits)
        upper = np.arange(len(known)) >= middle
        scores[tokens] += halving_scores(rows, odds[word], upper[word], learns[tokens], 1 << bits)
        width //= 2
        level += 1
    return scores


def halving_scores(rows: np.ndarray, odds: np.ndarray, upper: np.ndarray, learns: np.ndarray, size: int) -> np.ndarray:
    """Fit weights for choices between two halves, and give the log probability of each choice made."""
    weights = np.zeros((len(rows), size), np.float32)
    taught, start, made = rows[:, learns], odds[learns].astype(np.float32), upper[learns]
    bound = [(0.25 * len(rows) * np.bincount(r, minlength=size) + PENALTY).astype(np.float32) for r in taught]
    for step in range(WORD_STEPS):
        score = start + sum(w.take(r) for w, r in zip(weights, taught)) if step else start
        wrong = made - np.float32(1) / (np.float32(1) + np.exp(-score))
        for w, r, most in zip(weights, taught, bound):
            w += (np.bincount(r, wrong, size) - PENALTY * w) / most
    score = odds + sum(w.take(r) for w, r in zip(weights, rows))
    return -np.log(1 + np.exp(np.where(upper, -score, score)))


def score_words(tokens: DataFrame, depth: int) -> DataFrame:
    """``row`` and ``part``: the log probability of its words within their parts of shared cells.

    ``tokens`` has ``row``, ``learns``, ``marks`` and ``cells``. Each cell is divided ``depth`` times
    by word, and a part has all tokens of its words.
    """
    kinds = {"word": np.uint32, "last": np.uint32, "skipped": np.uint32, "row": np.int64, "learns": np.bool_, "length": np.int32}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            marks, cells = whole_texts(batch)
            sizes = [len(c) for c in batch.column("cells").to_pylist()]
            row, learns = batch.column("row").to_numpy(), batch.column("learns").to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(row)), sizes)
            shared = in_shared_cell(cells)
            group = cells[shared].astype(np.int64) * MEMBERS**depth + part_of(marks[shared], depth)
            order = np.argsort(group, kind="stable")
            group, shared = group[order], shared[order]
            # Tokens of one text follow each other in a group, so its row is sent once with their number.
            runs, length = np.unique(group * len(row) + text[shared], return_counts=True)
            found, first = np.unique(group, return_index=True)
            first_run = np.searchsorted(runs, found * len(row))
            own = runs % max(1, len(row))
            if len(found):
                packed = [np.split(v[shared], first[1:]) for v in (marks, *words_before(marks))]
                packed += [np.split(v, first_run[1:]) for v in (row[own], learns[own], length.astype(np.int32))]
                columns = [pa.array([part.tobytes() for part in parts], pa.binary()) for parts in packed]
                yield pa.RecordBatch.from_arrays([pa.array(found), *columns], ["group", *kinds])

    def score(group: pa.Table) -> pa.Table:
        word, last, skipped, row, learns, length = (
            np.frombuffer(b"".join(group.column(name).to_pylist()), kind) for name, kind in kinds.items()
        )
        scores = word_scores(word, context_keys(np.stack([last, skipped])), np.repeat(learns, length))
        return pa.table({"row": row, "part": np.add.reduceat(scores, np.cumsum(length) - length)})

    dealt = tokens.mapInArrow(deal, "group long, " + ", ".join(f"{name} binary" for name in kinds))
    return dealt.groupBy("group").applyInArrow(score, "row long, part double")


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Score the texts of ``docs`` (any columns, ``text``) by a model of those rows where ``learns`` holds.

    Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``, replacing
    such columns. Words are parted by ASCII white space and compared after lower-casing
    A-Z; every text ends with one more token, so a null or empty text has one.
    ``base_score`` sums the log10 of smoothed word frequencies, ``score`` the log10
    probabilities of the model. A null in ``learns`` counts as false.
    """
    spark = docs.sparkSession
    plain, learns = whole_text().cast("binary"), F.coalesce(learns, F.lit(False))
    counts = stored(count_words(docs.where(learns).select(plain.alias("text"))), "word-counts")
    held = vocabulary(counts)
    sent = spark.sparkContext.broadcast(held)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    names = [c for c in docs.columns if c.lower() not in [*added, "text"]]
    kept = F.struct(*names) if names else F.lit(None).cast("int")
    fields = "n_tokens long, n_held long, held_score double, rare array<binary>, marks binary, cells binary"

    @F.arrow_udf(fields)
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = list(read_texts(batch.to_pylist(), sent.value))
            columns = zip(*rows) if rows else [[]] * len(READ)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, READ.values())], list(READ))

    row = F.monotonically_increasing_id().alias("row")  # fixed by storing the table
    seen = stored(docs.select(kept.alias("kept"), row, learns.alias("learns"), read(plain).alias("read")).select("kept", "row", "learns", "read.*"), "texts-read")

    depth = part_depth(held)
    prior = (*held.prior(), *part_prior(counts, held, depth))
    weights = spark.sparkContext.broadcast(train_cells(seen.where("learns").select("marks", "cells"), prior, held.tokens))

    def score_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            sizes = [len(c) for c in batch.column("cells").to_pylist()]
            scores = cell_scores(weights.value, prior, *whole_texts(batch))
            parts = np.add.reduceat(scores, np.cumsum([0, *sizes[:-1]]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(parts)], ["row", "part"])

    nothing = [F.lit(0).alias("known"), F.lit(0.0).alias("more")]
    in_cells = seen.select("row", "marks", "cells").mapInArrow(score_cells, "row long, part double").select("row", "part", *nothing)
    in_words = score_words(seen.select("row", "learns", "marks", "cells"), depth).select("row", "part", *nothing)
    rare = seen.select("row", F.explode("rare").alias("word")).join(counts, "word").select(
        "row", F.lit(0.0).alias("part"), F.lit(1).alias("known"), (F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5))).alias("more")
    )
    sums = in_cells.union(in_words).union(rare).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("part", "known", "more")))
    spread = float(np.log10(held.tokens + 0.5 * (held.distinct + 1)))
    return seen.select("kept", "row", "n_tokens", "n_held", "held_score").join(sums, "row").select(
        *(F.col("kept").getField(c).alias(c) for c in names),
        "n_tokens",
        (F.col("n_held") + F.col("known")).alias("n_known"),
        F.lit(held.tokens).cast("long").alias("train_tokens"),
        (F.col("held_score") + (F.col("n_tokens") - F.col("n_held")) * F.log10(F.lit(0.5)) + F.col("more") - F.col("n_tokens") * F.lit(spread)).alias("base_score"),
        (F.col("part") / float(np.log(10))).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of those whose id's checksum leaves no remainder of 1 by 5."""
    docs = read_source(spark, root, "documents").select("doc_id", "text")
    held_out = id_checksum() % FOLDS == 1
    scored = score_texts(docs.withColumn("held_out", held_out), ~held_out)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
