"""Toxicity scores from a linear classifier on character n-grams.

Features are the distinct character n-grams of a text, each scaled by its naive Bayes
log-count ratio: how much more often toxic texts hold it than others. A logistic
regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import id_checksum, stored, whole_text
from shoplens.sources.tables import read_source

SIZES = (3, 4, 5)
#: N-grams are hashed into so many bits.
HASH_BITS = 20
#: Labelled documents that the classifier learns from at most, taken by a hash of their id.
MAX_TRAINING_ROWS = 20_000
#: N-grams that the classifier weighs, and the documents each must occur in.
MAX_FEATURES, MIN_DOCUMENTS = 1024, 5
THRESHOLD = 0.7
BATCH_CHARS = 1 << 20
PRIME, MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)
#: ASCII signs and white space count as a space.
LETTERS = np.arange(128, dtype=np.uint32)
LETTERS[[i for i in range(128) if not chr(i).isalnum()]] = 32


def ngram_hits(texts: list[str], wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct (text, n-gram) pairs with ``wanted`` n-grams, for one run of texts after another.

    Yields the number of texts in the run, the position of the text in it and the n-gram.
    """
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) < BATCH_CHARS):
            size += len(texts[end])
            end += 1
        run = [f" {t.lower()} " for t in texts[at:end]]
        codes = np.frombuffer("".join(run).encode("utf-32-le"), np.uint32).copy()
        ascii_codes = codes < 128
        codes[ascii_codes] = LETTERS[codes[ascii_codes]]
        ends = np.cumsum([len(t) for t in run])
        found = []
        hashed = codes
        for n in range(2, max(SIZES) + 1):
            hashed = hashed[:-1] * PRIME + codes[n - 1 :]
            if n in SIZES and len(hashed):
                grams = (hashed * MIX) >> np.uint32(32 - HASH_BITS)
                starts = np.flatnonzero(wanted[grams])
                text = np.searchsorted(ends, starts, "right")
                whole = starts + n <= ends[text]
                found.append(text[whole] << HASH_BITS | grams[starts[whole]])
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, int)
        yield end - at, pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)
        at = end


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Texts and labels of at most ``max_rows`` labelled documents, as a stored table."""
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    texts = docs.select("doc_id", whole_text().alias("text"))
    return stored(texts.join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int")), "toxicity-training")


def log_count_ratios(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that tell the classes apart best, and their log-count ratios."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, every = np.zeros((2, 1 << HASH_BITS), np.int64), np.ones(1 << HASH_BITS, bool)
        for batch in batches:
            toxic, done = batch.column(1).to_numpy(), 0
            for n, text, gram in ngram_hits(batch.column(0).to_pylist(), every):
                for label in (0, 1):
                    counts[label] += np.bincount(gram[toxic[done + text] == label], minlength=1 << HASH_BITS)
                done += n
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), *[pa.array(c[seen]) for c in counts]], ["gram", "clean", "toxic"]
        )

    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    rate = lambda name, label: F.log((F.col(name) + 0.5) / (sizes.get(label, 0) + 1.0))
    totals = rows.mapInArrow(count, "gram long, clean long, toxic long").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    ratio = rate("toxic", 1) - rate("clean", 0)
    held = F.col("clean") + F.col("toxic")
    expected = held * (sizes.get(1, 0) / max(1, sum(sizes.values())))
    surprise = F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)
    best = (
        totals.where(held >= MIN_DOCUMENTS).select("gram", ratio.alias("ratio"), surprise.alias("surprise"))
        .orderBy(F.desc("surprise"), "gram").limit(MAX_FEATURES).orderBy("gram").collect()
    )
    return np.array([r["gram"] for r in best], int), np.array([r["ratio"] for r in best], float)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """N-grams, their weights and the intercept, learnt from at most ``max_rows`` labelled documents.

    Without labels of both classes every text gets the share of toxic labels as its score.
    """
    rows = training_rows(docs, labels, max_rows)
    grams, ratios = log_count_ratios(rows)
    place = np.full(1 << HASH_BITS, -1)
    place[grams] = np.arange(len(grams))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[np.ndarray] = []
            for n, text, gram in ngram_hits(batch.column(0).to_pylist(), place >= 0):
                held.extend(np.split(place[gram], np.searchsorted(text, np.arange(1, n))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([h.astype(np.int32).tobytes() for h in held], pa.binary())], ["toxic", "held"]
            )

    table = rows.mapInArrow(features, "toxic int, held binary").toPandas()
    toxic = (table["toxic"].to_numpy() == 1).astype(float)
    held = [np.frombuffer(h, np.int32) for h in table["held"]]
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    intercept = float(np.log(share / (1 - share)))
    if not len(grams) or not 0 < toxic.sum() < len(toxic):
        return grams[:0], ratios[:0], intercept
    row, column = np.repeat(np.arange(len(held)), [len(h) for h in held]), np.concatenate(held)
    weights, intercept = regress(row, column, ratios, toxic, intercept)
    return grams, weights * ratios, intercept


def regress(
    row: np.ndarray, column: np.ndarray, scale: np.ndarray, target: np.ndarray, intercept: float,
    steps: int = 200, rate: float = 0.05, penalty: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse features of value ``scale``, by Adam."""
    weights = np.append(np.zeros(len(scale)), intercept)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = weights[-1] + np.bincount(row, (weights[:-1] * scale)[column], minlength=len(target))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) / len(target)
        slope = np.bincount(column, error[row], minlength=len(scale)) * scale + penalty * weights[:-1]
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def toxicity_score(model: tuple[np.ndarray, np.ndarray, float], text: Column) -> Column:
    """Probability that a text is toxic."""
    grams, weights, intercept = model

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << HASH_BITS)
        table[grams] = weights
        wanted = table != 0
        for texts in batches:
            sums = [np.zeros(0)]
            for n, at, gram in ngram_hits(texts.to_pylist(), wanted):
                sums.append(np.bincount(at, table[gram], minlength=n))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + intercept, -30, 30))))

    return score(text)


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``held_out`` and ``toxicity`` (0 to 1), replacing such columns.

    Learns from labelled rows that are not held out: those whose id's checksum leaves
    another remainder than 1 when divided by 3. Null texts are scored as empty ones.
    """
    held_out = id_checksum() % 3 == 1
    model = fit(docs, labels.where(~held_out))
    return docs.withColumn("held_out", held_out).withColumn("toxicity", toxicity_score(model, whole_text()))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_source(spark, root, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, read_source(spark, root, "labels"))
    return scored.select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier takes for toxic."""
    return with_toxicity(docs, labels).where(F.col("toxicity") < THRESHOLD).select(*docs.columns)
