"""Packing of token streams into training sequences with a fixed mixture of sources.

Every source is a queue of tokens. For each sequence a source is owed its share of the
positions; what it is owed and has not yet been given, always less than a token, is
carried to the next sequence. Since that deficit follows from the position alone, any
task can tell which tokens go where, and no task waits for another. When a source
runs out, the others share its part by their own weights.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import share_tokenizer, stored, whole_text
from shoplens.llm.token_counts import PIECES, byte_letters
from shoplens.sources.tables import read_source

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
#: Closes every document.
END_ID = 0
#: Pieces that a task hands on at a time.
BATCH_ROWS = 20_000


@lru_cache(maxsize=2)
def encoder(tokenizer: bytes) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level BPE file in the JSON format."""
    spec = json.loads(tokenizer)
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = {letter: b for b, letter in byte_letters().items()}
    ranks = {
        bytes([letters[c] for c in token]): i
        for token, i in spec["model"]["vocab"].items() if token not in specials
    }
    return tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=specials)


def queued_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode each text once and store it with its place in its source's queue.

    ``queued`` counts the tokens of the same source before it within its ``chunk``, the
    part of the table that one task wrote.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(shared.value)
        narrow = np.uint16 if encoding.n_vocab <= 1 << 16 else np.uint32
        chunk, queued = TaskContext.get().partitionId(), {}
        for batch in batches:
            starts, ids = [], []
            for source, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                tokens = encoding.encode(text.as_py(), allowed_special="all")
                tokens.append(END_ID)
                starts.append(queued.get(source, 0))
                queued[source] = starts[-1] + len(tokens)
                ids.append(np.array(tokens, narrow).tobytes())
            n_tokens = [len(i) // narrow().itemsize for i in ids]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array([chunk] * len(ids), pa.int32()),
                    pa.array(starts, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(ids, pa.binary()),
                ],
                ["doc_id", "source", "chunk", "queued", "doc_tokens", "ids"],
            )

    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), source.alias("source"), whole_text().alias("text"))
    schema = "doc_id long, source string, chunk int, queued long, doc_tokens long, ids binary"
    return stored(rows.mapInArrow(encode, schema), "token-queues")


@dataclass(frozen=True)
class Share:
    """What one source gives while the same sources take part.

    ``length`` tokens are laid out from position ``begin`` on; ``below`` of them come from
    the sources before this one and ``given`` from this one, whose tokens start at
    ``first`` in its queue.
    """

    begin: int
    length: int
    below: int
    given: int
    first: int


def mixture(totals: dict[str, int], weights: dict[str, float] | None = None) -> dict[str, list[Share]]:
    """Shares of each source, in order, until all queues are empty.

    Without ``weights`` every source has its part of all tokens, so that all run out
    together. Sources without a positive weight follow after the others.
    """
    left = {s: n for s, n in sorted(totals.items()) if n}
    shares: dict[str, list[Share]] = {s: [] for s in left}
    begin = 0
    while left:
        wanted = {s: totals[s] if weights is None else weights.get(s, 0) for s in left}
        wanted = {s: w for s, w in wanted.items() if w > 0} or {s: left[s] for s in left}
        scarce = min(wanted, key=lambda s: left[s] / wanted[s])
        given = {s: min(left[s], int(left[scarce] * (w / wanted[scarce]))) for s, w in wanted.items()}
        given[scarce] = left[scarce]
        if weights is None:
            given = dict(left)
        length, below = sum(given.values()), 0
        for s, n in given.items():
            if n:
                shares[s].append(Share(begin, length, below, n, totals[s] - left[s]))
            below += n
            left[s] -= n
        begin += length
        left = {s: n for s, n in left.items() if n}
    return shares


def pieces(shares: list[Share], start: int, end: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut tokens start to end of a queue: (from, length, sequence, offset in it) of each piece."""
    for share in shares:
        low, high = max(start - share.first, 0), min(end - share.first, share.given)
        if low >= high:
            continue
        n, below, upto = share.length, share.below, share.below + share.given
        sequence = max((share.begin + low * n // share.given) // size - 1, share.begin // size)
        t = max(sequence * size - share.begin, 0)
        before = t * below // n
        served = t * upto // n - before
        while served < high:
            until = min((sequence + 1) * size - share.begin, n)
            before_next = until * below // n
            served_next = until * upto // n - before_next
            if served_next > low and served_next > served:
                a, b = max(served, low), min(served_next, high)
                offset = share.begin + t - sequence * size + before_next - before + a - served
                yield share.first + a, b - a, sequence, offset
            sequence, t, before, served = sequence + 1, until, before_next, served_next


def pack_documents(
    docs: DataFrame,
    tokenizer: str = TOKENIZER,
    size: int = SEQUENCE_TOKENS,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Cut ``docs`` (doc_id, text, source) into pieces and place them in sequences.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``token_ids`` (little-endian 4-byte
    integers). Every sequence is full but the last. A null text is empty and has its
    end token only; rows without a source form a source of their own. The driver holds one
    total per source.
    """
    queues = queued_documents(docs, tokenizer)
    sums = queues.groupBy("source", "chunk").agg(F.sum("doc_tokens").alias("n")).persist()
    totals = {r["source"]: r["n"] for r in sums.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sums.select("source", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    plan = mixture(totals, weights)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
        types = [pa.int64()] * 6 + [pa.binary()]
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, source, first, n, ids in zip(*[c.to_pylist() for c in batch.columns]):
                narrow = np.frombuffer(ids, f"<u{len(ids) // n}")
                wide = narrow.astype("<u4").tobytes()
                for a, length, sequence, offset in pieces(plan[source], first, first + n, size):
                    a -= first
                    rows.append((doc_id, a, length, n, sequence, offset, wide[4 * a : 4 * (a + length)]))
                if len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    placed = queues.join(ahead, ["source", "chunk"]).select(
        "doc_id", "source", (F.col("ahead") + F.col("queued")).alias("first"), "doc_tokens", "ids"
    )
    return placed.mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its tokens."""
    return pack_documents(read_source(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
