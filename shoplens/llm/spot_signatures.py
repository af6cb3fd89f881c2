"""Document fingerprints from spot signatures, and near duplicates by them.

Common words such as articles sit evenly in running text but not in menus, tables or
boilerplate. Each of them anchors a signature: the chain of the next content words. Which
words are common is counted over all documents, so that it holds for their languages.
Where a stretch of text has no anchor, chains start at content words chosen by their
hash, so signatures are spread over the whole of every text. The set of hashed signatures
is the text's fingerprint, and fingerprints are compared by the Jaccard likeness of their
sets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import whole_text

CHAIN_WORDS = 2
#: So many content words in a row hold the start of a chain.
WINDOW = 4
LIKENESS = 0.8
#: Anchors make up at most this share of the different words of a text, on average.
ANCHOR_SHARE = 1 / 8
#: Most anchors that are sent to every task.
MOST_ANCHORS = 1000
#: Stands for all words together in their counts; no hash is negative.
EVERY_WORD = -1
#: The hash of a word that consists of signs only.
NOTHING = zlib.crc32(b"")
#: Signs that may surround a word.
SIGNS = b".,;:!?\"'()[]|*#$%&"


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word of a lower-cased text without the signs around it; mere signs are left out."""
    words = text.split()
    hashes = np.fromiter(map(zlib.crc32, [word.strip(SIGNS) for word in words]), np.uint32, len(words))
    return hashes[hashes != NOTHING]


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct values; on short arrays much faster than ``np.unique``."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def common_words(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Sorted hashes of the words that occur in most documents, to serve as anchors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [distinct(word_hashes(text.as_py().lower())) for text in batch.column(0)]
            if found:
                words, n = np.unique(np.concatenate(found), return_counts=True)
                columns = [np.append(words.astype(np.int64), EVERY_WORD), np.append(n, n.sum())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n"])

    partial = docs.select(whole_text(text_col).cast("binary").alias("text")).mapInArrow(count, "word long, n long")
    holders = partial.groupBy("word").agg(F.sum("n").alias("n"))
    first = holders.orderBy(F.desc("n"), "word").limit(MOST_ANCHORS + 1).collect()
    room = sum(n for word, n in first if word == EVERY_WORD) * ANCHOR_SHARE
    anchors = []
    for word, n in first:
        if word != EVERY_WORD:
            room -= n
            if room < 0:
                break
            anchors.append(word)
    return np.array(sorted(anchors), np.uint32)


def spot_signatures(text: bytes, anchors: np.ndarray, chain: int = CHAIN_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the chains of a lower-cased text.

    Chains start at the first content word, after each anchor and ``chain`` words before
    the end. Where ``WINDOW`` content words in a row have no start among them, the one with
    the least hash becomes one. In a run of anchors, those after the first ``WINDOW`` count
    as content. A text with less has the signature of its sequence, and one without words none.
    """
    hashes = word_hashes(text)
    places = np.arange(len(hashes))
    common = np.searchsorted(anchors, hashes, "right") > np.searchsorted(anchors, hashes)
    common &= places - np.maximum.accumulate(np.where(common, -1, places)) <= WINDOW
    content = hashes[~common]
    if not len(content):
        words = text.split()
        return np.array([zlib.crc32(b" ".join(words))] if words else [], np.uint32)
    starts = np.zeros(len(content) + 1, bool)
    starts[(places - np.cumsum(common) + 1)[common]] = True
    starts[[0, max(0, len(content) - chain)]] = True
    if len(content) >= WINDOW:
        before = np.concatenate([[0], np.cumsum(starts[:-1])])
        without = np.flatnonzero(before[WINDOW:] == before[:-WINDOW])
        starts[without + content[without[:, None] + np.arange(WINDOW)].argmin(axis=1)] = True
    padded = np.concatenate([content, np.zeros(chain, np.uint32)])
    spots = np.flatnonzero(starts[:-1])
    signatures = np.zeros(len(spots), np.uint32)
    for step in range(chain):
        signatures = (signatures ^ padded[spots + step]) * np.uint32(2654435761)
        signatures ^= signatures >> np.uint32(15)
    return distinct(signatures)


def fingerprint_of(text_col: str, anchors: np.ndarray) -> Column:
    """The fingerprint of a text column: its signatures as 8 hex digits each, in order.

    Texts that are equal after lower-casing A-Z have equal fingerprints; a null text and
    one without words have the empty fingerprint.
    """

    @F.arrow_udf("string")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([to_digits(spot_signatures(t.as_py().lower(), anchors)) for t in texts], pa.string())

    return fingerprint(whole_text(text_col).cast("binary"))


def with_fingerprint(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint``, replacing a column of that name; anchors are the common words of ``docs``."""
    return docs.withColumn("fingerprint", fingerprint_of(text_col, common_words(docs, text_col)))


def to_digits(signatures: np.ndarray) -> str:
    return signatures.astype(">u4").tobytes().hex()


def signature_set(digits: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(digits), ">u4")


def jaccard(left: np.ndarray, right: np.ndarray, at_least: float = 0.0) -> float:
    """Likeness of two sets; 0 without a comparison where their sizes rule out ``at_least``."""
    small, large = sorted((len(left), len(right)))
    if not large:
        return 1.0
    if small < at_least * large:
        return 0.0
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return shared / (small + large - shared)


def likeness(left: str, right: str, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two fingerprint columns, from 0 to 1; two empty ones are alike."""

    @F.arrow_udf("double")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            pairs = zip(a.to_pylist(), b.to_pylist())
            yield pa.array([1.0 if x == y else jaccard(signature_set(x), signature_set(y), at_least) for x, y in pairs], pa.float64())

    return compare(left, right)


def near_duplicate_pairs(fingerprints: DataFrame, at_least: float = LIKENESS) -> DataFrame:
    """Pairs of distinct fingerprints ``a`` < ``b`` that are alike, with their ``likeness``.

    Fingerprints are partitioned by the size of their sets, so that a set meets only its
    own size class and the next. There it is looked up by its rarest signatures, as many
    as alike sets cannot all miss. Equal fingerprints count once; join the pairs back to
    the documents by fingerprint.
    """
    sets = fingerprints.select("fingerprint").where("fingerprint != ''").distinct()
    size = F.length("fingerprint") / 8
    band = F.floor(F.log(size) / F.log(F.lit(1 / at_least)) + 1e-9)
    starts = F.sequence(F.lit(1), F.length("fingerprint"), F.lit(8))
    spots = sets.select("fingerprint", size.alias("size"), band.alias("band"), F.explode(
        F.transform(starts, lambda i: F.substring("fingerprint", i, F.lit(8)))
    ).alias("spot"))
    holders = spots.groupBy("spot").count()
    rank = F.row_number().over(Window.partitionBy("fingerprint").orderBy("count", "spot"))
    needed = F.col("size") - F.ceil(F.col("size") * at_least - 1e-9) + 1
    rarest = spots.join(holders, "spot").withColumn("rank", rank).where(F.col("rank") <= needed)
    left = rarest.select(F.col("fingerprint").alias("a"), "spot", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    right = rarest.select(F.col("fingerprint").alias("b"), "spot", "band", F.col("band").alias("own"))
    met = left.join(right, ["band", "spot"]).where(
        F.length("a").between(F.length("b") * at_least - 1e-6, F.length("b") / at_least + 1e-6) & (F.col("a") != F.col("b"))
    )
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.withColumn("likeness", likeness("a", "b", at_least)).where(F.col("likeness") >= at_least)
