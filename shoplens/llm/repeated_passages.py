"""Substring deduplication: passages that an earlier document has already.

Every window of ``WINDOW`` words gets a Rabin-Karp hash. Documents are dealt into
blocks of consecutive ids; a block sends the distinct hashes it holds, sorted, to
tasks that each own a range of hash values. These answer with one bit for each hash:
whether an earlier block has it too. So a window is sent once for each block, however
often it occurs. Windows found to repeat are merged into the longest intervals.

Hashes have 64 bits: among w distinct windows, about w in 2^64 take part in a false match
with any given window.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import id_blocks, shuffle_width
from shoplens.sources.tables import read_source

WINDOW = 13
BLOCK = "_block"
#: Bytes of text that are hashed at a time.
BATCH_BYTES = 1 << 20
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
ADDED = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("removed_spans", SPANS),
    T.StructField("kept_text", T.StringType()),
]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in a buffer of text that begins and ends with a space."""
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    hashes = sizes.astype(np.uint64)
    open_words, k = np.arange(len(starts)), 0
    while len(open_words):
        hashes[open_words] = hashes[open_words] * BASE + data[starts[open_words] + k]
        k += 1
        open_words = open_words[sizes[open_words] > k]
    return starts, mixed(hashes)


def window_hashes(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of all texts in order, and the number of words of each text."""
    hashes, counts, batch, size = [], [], [], 0
    for i, text in enumerate(texts):
        batch.append(text)
        size += len(text) + 1
        if size < BATCH_BYTES and i + 1 < len(texts):
            continue
        data = np.frombuffer(b" " + b" ".join(batch) + b" ", np.uint8)
        starts, words = word_hashes(data)
        ends = np.cumsum([len(t) + 1 for t in batch])
        n_words = np.diff(np.searchsorted(starts, ends + 1), prepend=0)
        if len(words) >= window:
            rolled = np.zeros(len(words) - window + 1, np.uint64)
            for k in range(window):
                rolled = rolled * BASE + words[k : len(rolled) + k]
            left = np.repeat(np.cumsum(n_words), n_words) - np.arange(len(words))
            hashes.append(mixed(rolled)[left[: len(rolled)] >= window])
        counts.append(n_words)
        batch, size = [], 0
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate([np.zeros(0, int), *counts])


def to_planes(hashes: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: in sorted hashes the upper ones repeat, so they compress."""
    return np.ascontiguousarray(hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def in_id_order(docs: pa.Table, id_col: str) -> pa.Table:
    return docs.sort_by([(id_col, "ascending")])


def repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    blocks: int | None = None,
) -> DataFrame:
    """Find the words covered by a window that also starts in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (word positions, end exclusive)
    and ``kept_text`` (the other words, joined by one space), replacing such columns.
    Words are parted by ASCII white space. Null and short texts have no window.
    Rows without an id count as one document after all others, rows that share an
    id as one document. ``blocks`` sets how finely documents and hashes are dealt;
    a task holds one block's text.
    """
    blocks = blocks or 2 * shuffle_width(docs.sparkSession)
    docs = docs.drop(*[field.name for field in ADDED])
    names = docs.columns
    dealt = id_blocks(docs, id_col, blocks, BLOCK)
    borders = np.array([(i << 64) // blocks for i in range(1, blocks)], np.uint64)

    def texts_of(block: pa.Table) -> list[bytes]:
        return [t or b"" for t in block.column(text_col).cast(pa.binary()).to_pylist()]

    def send(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        hashes = np.unique(window_hashes(texts_of(in_id_order(block, id_col)), window)[0])
        parts = np.split(hashes, np.searchsorted(hashes, borders))
        rows = [(i, key[0].as_py(), to_planes(part)) for i, part in enumerate(parts) if len(part)]
        return pa.table(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int32(), pa.int32(), pa.binary()))],
            ["part", BLOCK, "hashes"],
        )

    def answer(sent: pa.Table) -> pa.Table:
        sent = sent.sort_by(BLOCK)
        parts = [from_planes(h) for h in sent.column("hashes").to_pylist()]
        together = np.concatenate(parts)
        order = np.argsort(together, kind="stable")  # of equal hashes the earliest block comes first
        ranked = together[order]
        seen = np.zeros(len(together), bool)
        seen[order[1:]] = ranked[1:] == ranked[:-1]
        bits = [np.packbits(s).tobytes() for s in np.split(seen, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table(
            [sent.column("part"), sent.column(BLOCK), pa.array([len(p) for p in parts], pa.int64()), pa.array(bits, pa.binary())],
            ["part", BLOCK, "n", "seen"],
        )

    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = in_id_order(block, id_col)
        texts = texts_of(block)
        hashes, n_words = window_hashes(texts, window)
        answers = answers.sort_by("part")
        seen = np.concatenate([
            np.zeros(0, bool),
            *[
                np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
                for n, bits in zip(answers.column("n").to_pylist(), answers.column("seen").to_pylist())
            ],
        ])
        ids = block.column(id_col).to_pylist()
        document = np.cumsum([i > 0 and ids[i] != ids[i - 1] for i in range(len(ids))]).astype(int)
        n_windows = np.maximum(n_words - window + 1, 0)
        owner = np.repeat(document, n_windows)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        repeats = seen[which] | (owner[first[which]] < owner) if len(hashes) else np.zeros(0, bool)

        found = {field.name: [] for field in ADDED}
        at = 0
        for text, words, windows in zip(texts, n_words.tolist(), n_windows.tolist()):
            hits = np.flatnonzero(repeats[at : at + windows])
            at += windows
            split, spans, removed = text.split(), [], 0
            if len(hits):
                breaks = np.flatnonzero(np.diff(hits) > window)
                starts, ends = hits[np.r_[0, breaks + 1]], hits[np.r_[breaks, -1]] + window
                spans = [{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist())]
                keep = np.ones(words, bool)
                for span in spans:
                    keep[span["start"] : span["end"]] = False
                split = compress(split, keep)
                removed = int(words - keep.sum())
            for name, value in zip(found, (words, removed, spans, b" ".join(split).decode())):
                found[name].append(value)
        types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string()]
        columns = [block.column(name) for name in names]
        added = [pa.array(values, kind) for values, kind in zip(found.values(), types)]
        return pa.table([*columns, *added], [*names, *found])

    sent = dealt.groupBy(BLOCK).applyInArrow(send, f"part int, {BLOCK} int, hashes binary")
    answers = sent.groupBy("part").applyInArrow(answer, f"part int, {BLOCK} int, n long, seen binary")
    result = T.StructType([*docs.schema.fields, *ADDED])
    return dealt.groupBy(BLOCK).cogroup(answers.groupBy(BLOCK)).applyInArrow(remove, result)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without repeated passages; texts that hold none stay as they are.

    ``n_chars``, where there is such a column, follows the text.
    """
    cleaned = repeated_passages(docs, window)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    columns = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("n_chars"))}
    return cleaned.select(*[
        columns[c].cast(docs.schema[c].dataType).alias(c) if c in columns else F.col(c) for c in docs.columns
    ])


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many of them repeat, and a digest of the others."""
    docs = read_source(spark, root, "documents").select("doc_id", "text")
    return repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
