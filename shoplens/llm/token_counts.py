"""Token counts of whole texts, by byte-pair merging that never names a token.

A text is split into pieces as the tokenizer does. The symbols of a piece (its
bytes) form a linked list, and a heap holds the ranks of adjacent pairs. The
lowest-rank pair is merged again and again; the count is the number of initial
symbols less the number of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import share_tokenizer, whole_text
from shoplens.sources.tables import read_source

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
#: How byte-level tokenizers split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose counts a worker remembers before it starts afresh.
REMEMBERED = 1 << 19
_POSITION = (1 << 32) - 1


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceCounts(dict):
    """Token count per piece, merged on first sight."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        ids = spec["model"]["vocab"]
        self.symbol = [ids[letter] for _, letter in sorted(byte_letters().items())]
        self.rank: dict[int, int] = {}
        self.made: list[int] = []
        for left, right in spec["model"]["merges"]:
            self.rank[ids[left] << 32 | ids[right]] = len(self.made)
            self.made.append(ids[left + right])
        specials = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.specials = regex.compile("|".join(specials)) if specials else None
        self.pieces = regex.compile(PIECES)

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[piece] = self.merged(piece.encode())
        return count

    def merged(self, piece: bytes) -> int:
        """Symbols left when no adjacent pair can be merged any more."""
        symbols = [self.symbol[b] for b in piece]
        n = left = len(symbols)
        rank = self.rank.get
        heap = []
        for i in range(n - 1):
            r = rank(symbols[i] << 32 | symbols[i + 1])
            if r is not None:
                heap.append(r << 32 | i)
        heapq.heapify(heap)
        following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            entry = heapq.heappop(heap)
            r, i = entry >> 32, entry & _POSITION
            j = following[i]
            if symbols[i] < 0 or j >= n or rank(symbols[i] << 32 | symbols[j]) != r:
                continue  # one of the two symbols has been merged since
            symbols[i], symbols[j] = self.made[r], -1
            left -= 1
            after, before = following[j], preceding[i]
            following[i] = after
            if after < n:
                preceding[after] = i
                r = rank(symbols[i] << 32 | symbols[after])
                if r is not None:
                    heapq.heappush(heap, r << 32 | i)
            if before >= 0:
                r = rank(symbols[before] << 32 | symbols[i])
                if r is not None:
                    heapq.heappush(heap, r << 32 | before)
        return left

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's own string counts as one."""
        parts = self.specials.split(text) if self.specials else [text]
        found = self.pieces.findall
        return len(parts) - 1 + sum(sum(map(self.__getitem__, found(part))) for part in parts)


@lru_cache(maxsize=2)
def piece_counts(tokenizer: bytes) -> PieceCounts:
    return PieceCounts(tokenizer)


def token_counts(docs: DataFrame, tokenizer: str = TOKENIZER, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long), replacing a column of that name.

    ``tokenizer`` is a byte-level BPE file in the JSON format. The empty text and a
    null text have 0 tokens. Characters newer than the installed ``regex`` package's
    Unicode tables are split as unassigned ones.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = piece_counts(shared.value)
        for texts in batches:
            yield pa.array([counts.count(t.as_py()) for t in texts], pa.int64())

    return docs.withColumn("n_tokens", count(whole_text(text_col)))


def count_document_tokens(
    spark: SparkSession, root: str, tokenizer: str = TOKENIZER, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    docs = read_source(spark, root, "documents").select("doc_id", "text")
    return token_counts(docs, tokenizer).select(
        "doc_id",
        F.octet_length(whole_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
