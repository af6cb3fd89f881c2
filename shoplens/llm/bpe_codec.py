"""Exact byte-pair encoding by backtracking over longest matches, and decoding by table.

An automaton finds the longest token that starts at each position. The encoder
takes it if it fits the token before, which a table of merges decides, else a
shorter one; where none fits it goes back one token. Each position is given up at
most once, so the time is linear in the length of the text.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import share_tokenizer, whole_text
from shoplens.llm.token_counts import byte_letters
from shoplens.sources.tables import read_source

TOKENIZER = "word_bpe_49k.json"
#: How the tokenizer picks words from a normalised text.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Stands for the end of a word inside the automaton; no symbol of a word is a space.
END = " "
#: Words whose tokens a worker remembers before it starts afresh.
REMEMBERED = 1 << 18


class WordCodec(dict):
    """Token ids (as 4-byte integers) per word, encoded on first sight."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        merges = [tuple(pair) for pair in model["merges"]]
        self.first_merged = min((ids[a + b.removesuffix(suffix) + suffix * b.endswith(suffix)]
                                 for a, b in merges), default=len(ids))
        self.merged = {(ids[a], ids[b]): ids[a + b] for a, b in merges}
        if list(self.merged.values()) != sorted(self.merged.values()):
            raise ValueError("token ids must follow the order of the merges")
        self.parts = {token: pair for pair, token in self.merged.items()}

        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelled = {t: i for t, i in ids.items() if t not in specials}
        spelled = {t.removesuffix(suffix) + END * t.endswith(suffix): i for t, i in spelled.items()}
        self.length = {i: len(t) for t, i in spelled.items()}
        self.shorter = {
            i: next((spelled[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in spelled), None)
            for t, i in spelled.items()
        }
        self.automaton = ahocorasick.Automaton()
        for token, i in spelled.items():
            self.automaton.add_word(token[::-1], i)
        self.automaton.make_automaton()

        self.specials = specials
        self.special = regex.compile(f"({'|'.join(map(regex.escape, specials))})") if specials else None
        self.words = regex.compile(WORDS)
        self.letters = {b: letter for b, letter in byte_letters().items()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        spelled = "".join([self.letters[b] for b in word.encode()]) + END
        found = self[word] = array("I", self.backtrack(spelled)).tobytes()
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the symbols of both tokens leaves a boundary between them.

        Walks back through the merges that made the two symbols at the boundary,
        latest first. If some pair of them would have merged before either was
        merged further, the boundary would not exist.
        """
        until = len(self.length) + self.first_merged
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < until:
                return False
            if left > right and left >= self.first_merged:
                until, left = left, self.parts[left][1]
            elif right >= self.first_merged:  # of equal pairs the leftmost merges first
                until, right = right + 1, self.parts[right][0]
            else:
                return True

    def backtrack(self, word: str) -> list[int]:
        n = len(word)
        longest: list[int | None] = [None] * n
        for end, token in self.automaton.iter(word[::-1]):
            start = n - 1 - end
            if longest[start] is None:  # matches come longest first
                longest[start] = token
        tokens: list[int] = []
        dead = set()
        position, token = 0, longest[0]
        while position < n:
            while token is not None:
                end = position + self.length[token]
                if end not in dead and (not tokens or self.fits(tokens[-1], token)):
                    break
                token = self.shorter[token]
            if token is not None:
                tokens.append(token)
                position = end
                token = longest[position] if position < n else None
            else:
                dead.add(position)
                token = tokens.pop()
                position -= self.length[token]
        return tokens

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 4-byte integers."""
        found = []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.specials:
                found.append(array("I", [self.specials[part]]).tobytes())
            else:
                # Lower-casing goes letter by letter, without the final form of sigma.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found.extend(map(self.__getitem__, self.words.findall(plain)))
        return b"".join(found)


class Spellings:
    """Decoder: the spelling of token i, and a space, lies between offsets i and i + 1."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            texts[i] = token.encode() + b" "
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.spelling = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: bytes) -> bytes:
        """Spellings of the tokens, parted by single spaces."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        starts = self.offsets[tokens]
        sizes = self.offsets[tokens + 1] - starts
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self.spelling[at[:-1]].tobytes()


@lru_cache(maxsize=2)
def spellings(tokenizer: bytes) -> Spellings:
    return Spellings(tokenizer)


@lru_cache(maxsize=2)
def word_codec(tokenizer: bytes) -> WordCodec:
    return WordCodec(tokenizer)


def encode_texts(docs: DataFrame, tokenizer: str = TOKENIZER, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, little-endian 4-byte integers), replacing a column of that name.

    A null text is encoded as the empty text, which has no tokens.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = word_codec(shared.value)
        for texts in batches:
            yield pa.array([codec.encode(t.as_py()) for t in texts], pa.binary())

    return docs.withColumn("token_ids", encode(whole_text(text_col)))


def decode_texts(encoded: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """Add ``decoded`` (string) from ``token_ids``; null ids decode to the empty text."""
    shared = share_tokenizer(encoded.sparkSession, tokenizer)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = spellings(shared.value)
        for ids in batches:
            yield pa.array([table.decode(i.as_py() or b"") for i in ids], pa.binary())

    return encoded.withColumn("decoded", decode("token_ids").cast("string"))


def round_trip_documents(spark: SparkSession, root: str, tokenizer: str = TOKENIZER) -> DataFrame:
    """Encode and decode every document; token count and digests of ids and decoded text."""
    docs = read_source(spark, root, "documents").select("doc_id", "text")
    return decode_texts(encode_texts(docs, tokenizer), tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
