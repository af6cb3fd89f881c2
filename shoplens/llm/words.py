"""Words of many texts at once, as numbers: helpers for operators that scan windows of words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame

#: Bytes of text whose words are held at a time.
SLICE_BYTES = 1 << 21
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def byte_table(parting: bytes, marks: bytes = b"", mark: int = 0xFF) -> bytes:
    """A table for ``bytes.translate``: A-Z become a-z, ``parting`` bytes spaces, ``marks`` bytes ``mark``.

    It works on UTF-8, where other characters have no byte below 128.
    """
    table = bytearray(range(256))
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for byte in parting:
        table[byte] = 0x20
    for byte in marks:
        table[byte] = mark
    return bytes(table)


def slices(texts: list[bytes], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` bytes each; a longer text has a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def numbered(split: list[list[bytes]]) -> tuple[np.ndarray, pa.Array]:
    """A number for every word of all texts in order, and the distinct words that the numbers stand for."""
    words = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode()
    return words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word of a binary array; equal words have equal hashes everywhere."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"\0", np.uint8)
    starts, sizes = offsets[:-1], np.diff(offsets)
    hashes = sizes.astype(np.uint64)
    left, k = np.flatnonzero(sizes), 0
    while len(left):
        hashes[left] = hashes[left] * BASE + data[starts[left] + k]
        k += 1
        left = left[sizes[left] > k]
    return mixed(hashes)
