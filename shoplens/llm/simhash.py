"""Near duplicates by SimHash, found with multi-index hashing.

A fingerprint has 64 bits, one for each bit that is set in over half of the hashes of
a text's word shingles. If two fingerprints differ in at most three bits, they differ
in at most one bit of their upper or of their lower half. So every fingerprint is
looked up in a table of halves with each bit flipped in turn, and full distances are
verified. Equal fingerprints are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import checkpointed, shuffle_width, stored, whole_text
from shoplens.llm.components import connected_components
from shoplens.sources.tables import read_source

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Shingles whose bits are counted, and pairs that are compared, at a time.
BATCH = 1 << 18


def simhash(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a lower-cased text; 0 if it has no words."""
    words = text.split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(words_per_shingle)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BATCH):
        bits += np.unpackbits(hashes[i : i + BATCH].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def with_simhash(docs: DataFrame, text_col: str = "text", words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash`` (long), replacing a column of that name. A null text is empty."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [simhash(t.as_py().lower(), words_per_shingle) for t in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn("simhash", fingerprints(whole_text(text_col).cast("binary")))


class Forest:
    """Groups of numbered items that are joined pair by pair."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self.roots()
        pairs = np.sort(np.stack([roots[left], roots[right]], axis=1), axis=1)
        parent = self.parent
        for a, b in np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0).tolist():
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            parent[max(a, b)] = min(a, b)


def _join_ranges(forest: Forest, values: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
    """Join each item ``own`` with those of items low to high that are near enough."""
    sizes = high - low
    ends = np.cumsum(sizes)
    at = 0
    while at < len(own):
        done = ends[at - 1] if at else 0
        until = max(at + 1, int(np.searchsorted(ends, done + BATCH, "right")))
        part = sizes[at:until]
        left = np.repeat(own[at:until], part)
        right = np.arange(part.sum()) + np.repeat(low[at:until] - (np.cumsum(part) - part), part)
        near = np.bitwise_count(values[left] ^ values[right]) <= MAX_BITS
        forest.join(left[near], right[near])
        at = until


def rotated(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def linked_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect distinct fingerprints that share their upper quarter and are near.

    The table's entries are the upper halves. Each is looked up as it is and with one
    bit of its second quarter flipped. Where that finds more fingerprints than there
    are ways to flip up to three of the bits in question, those are tried out instead,
    so that the work for a fingerprint stays bounded in a crowd of near copies.
    """
    values = np.sort(values)
    everyone, upper = np.arange(len(values)), values >> np.uint64(32)
    entries, low, counts = np.unique(upper, return_index=True, return_counts=True)
    high = low + counts

    def find(wanted: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return at, table[at] == wanted

    load, neighbours = counts.copy(), []
    for bit in range(16):
        wanted = entries ^ np.uint64(1 << bit)
        at, hit = find(wanted, entries)
        hit &= wanted > entries
        load[hit] += counts[at[hit]]
        neighbours.append((at, hit))
    ways = [
        sum(1 << b for b in bits)
        for n in range(1, MAX_BITS + 1)
        for bits in combinations(range(48), n)
        if sum(b >= 32 for b in bits) <= 1
    ]
    entry = np.repeat(np.arange(len(entries)), counts)
    crowded = load[entry] > len(ways)
    forest, few = Forest(len(values)), everyone[~crowded]
    if crowded.any():
        for way in ways:
            at, hit = find(values[crowded] ^ np.uint64(way), values)
            forest.join(everyone[crowded][hit], at[hit])
    _join_ranges(forest, values, few, few + 1, high[entry[few]])
    for at, hit in neighbours:
        own = few[hit[entry[few]]]
        _join_ranges(forest, values, own, low[at[entry[own]]], high[at[entry[own]]])
    roots = forest.roots()
    linked = roots != everyone
    return values[linked], values[roots[linked]]


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints that differ in at most three bits.

    ``fingerprints`` has distinct values in column ``simhash``. Of the four quarters of
    two near fingerprints, one is equal while the next, going round, differs in one bit
    at most. So each fingerprint is dealt out four times, by each quarter, and searched
    within those that share it. Not every near pair gets a link of its own, but the links
    connect the same groups.
    """
    quarters = F.array(*[
        F.struct(F.lit(q).alias("quarter"), F.expr(f"shiftrightunsigned(simhash, {48 - 16 * q}) & 65535L").alias("bits"))
        for q in range(4)
    ])
    dealt = fingerprints.select("simhash", F.explode(quarters).alias("table")).select("simhash", "table.*")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        values, quarter = (np.concatenate(p) for p in zip(*parts))
        for q in np.unique(quarter).tolist():
            links = linked_values(rotated(values[quarter == q], 16 * q))
            columns = [pa.array(rotated(v, 64 - 16 * q).view(np.int64)) for v in links]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    width = shuffle_width(fingerprints.sparkSession)
    return dealt.repartition(width, "quarter", "bits").select("simhash", "quarter").mapInArrow(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``simhash`` and ``component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest id that can be reached over near fingerprints. Texts
    without words have the fingerprint 0 and are linked like any other. Rows without
    an id count for links, but not as the smallest id.
    """
    signed = checkpointed(with_simhash(docs.select(id_col, text_col), text_col).select(id_col, "simhash"))
    distinct = signed.groupBy("simhash").agg(F.min(id_col).alias("least"))
    joined = connected_components(checkpointed(near_links(distinct.select("simhash"))))
    placed = distinct.join(joined, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "least", F.coalesce("component", "simhash").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = placed.join(least, "component").select("simhash", "component_id")
    return signed.join(groups, "simhash").select(id_col, "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, that with the smallest id.

    Rows without an id come last, and rows with equal ids in any order. Rows are told apart
    by a key of their own, so ids may be missing or repeated.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-texts")
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), "_row")
    groups = near_duplicate_groups(keyed.select(order.alias("_order"), text_col), "_order", text_col)
    dropped = groups.where("_order._row != component_id._row").select("_order._row")
    return keyed.join(dropped, "_row", "left_anti").select(*docs.columns)


def document_simhashes(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_source(spark, root, "documents"))
    digits = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
