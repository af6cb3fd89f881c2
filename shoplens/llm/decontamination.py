"""Benchmark decontamination: find passages of test items in documents and remove them.

Spark cuts the test items into windows of words. Their hashes go to every task as a set,
beside the windows themselves, in parts of bounded size. A task runs over all word
windows of its documents, looks their hashes up and verifies each hit word by word, so
documents are never shuffled. Each further part of a very large benchmark means one more
run over the documents, which carries along what was found before.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import lower_ascii, stored, whole_text
from shoplens.llm.words import BASE, byte_table, mixed, numbered, slices, unused_name
from shoplens.sources.tables import read_source

WINDOW = 10
#: Most bytes of test windows that are sent to the executors at a time.
PART_BYTES = 64 << 20
#: Words are runs of letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TO_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>, clean_text: string>"
FOUND_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
    ("clean_text", pa.string()),
])


def item_windows(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct pairs of ``words`` (space-joined) and ``item``; a short item is one window."""
    words = F.regexp_extract_all(lower_ascii(whole_text(text_col)), F.lit(f"({WORD})"))
    item = F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        benchmark.select(item, words.alias("words"))
        .where(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("start"))
        .select(F.array_join(F.slice("words", F.col("start"), F.lit(window)), " ").alias("words"), "item")
        .distinct()
    )


class WindowSet:
    """Windows of test items, by number of words: sorted hashes, then the words to verify a hit."""

    def __init__(self, words: list[bytes], items: list[str]):
        owners: dict[bytes, list[str]] = {}
        for text, item in zip(words, items):
            owners.setdefault(text, []).append(item)
        self.vocabulary = pa.array(sorted({w for text in owners for w in text.split(b" ")}), pa.binary())
        sized: dict[int, list[bytes]] = {}
        for text in owners:
            sized.setdefault(text.count(b" ") + 1, []).append(text)
        #: Per size: hashes in order, the windows' word numbers, and the items of each window.
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray, list[list[str]]]] = {}
        for size, texts in sized.items():
            split = pa.array([w for text in texts for w in text.split(b" ")], pa.binary())
            rows = pc.index_in(split, value_set=self.vocabulary).to_numpy().astype(np.int64).reshape(-1, size)
            hashes = row_hashes(rows)
            order = np.argsort(hashes, kind="stable")
            self.by_size[size] = hashes[order], rows[order], [owners[texts[i]] for i in order]

    def hits(self, numbers: np.ndarray, dictionary: pa.Array) -> Iterator[tuple[int, np.ndarray, list[list[str]]]]:
        """Per window size: the size, where its windows occur, and the items of each occurrence."""
        known = pc.fill_null(pc.index_in(dictionary, value_set=self.vocabulary), -1).to_numpy(zero_copy_only=False)
        numbers = known.astype(np.int64)[numbers]
        stops = np.append(np.flatnonzero(numbers < 0), len(numbers))
        run = stops[np.searchsorted(stops, np.arange(len(numbers)))] - np.arange(len(numbers))
        for size, (hashes, rows, items) in self.by_size.items():
            at = np.flatnonzero(run >= size)
            read = numbers[at[:, None] + np.arange(size)]
            looked = row_hashes(read)
            place = np.searchsorted(hashes, looked)
            end = np.searchsorted(hashes, looked, "right")
            while len(at):  # windows with equal hashes are tried one after the other
                open_ = place < end
                at, read, place, end = at[open_], read[open_], place[open_], end[open_]
                same = (rows[place] == read).all(axis=1)
                yield size, at[same], [items[p] for p in place[same].tolist()]
                place = place + 1


def row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in mixed(rows.astype(np.uint64) + BASE).T:
        hashes = hashes * BASE + column
    return mixed(hashes)


def scan(texts: list[bytes], windows: WindowSet, before: list[dict | None]) -> list[dict]:
    """What the texts hold of the windows, added to what was found ``before``."""
    split = [[*text.translate(TO_WORDS).split(), b""] for text in texts]  # the empty word parts the texts
    ends = np.cumsum([len(words) for words in split])
    hit: dict[int, list[tuple[int, int]]] = {}
    owners: dict[int, set[str]] = {}
    for size, places, items in windows.hits(*numbered(split)):
        texts_hit = np.searchsorted(ends, places, "right")
        for text, place, item in zip(texts_hit.tolist(), places.tolist(), items):
            start = place - int(ends[text]) + len(split[text])
            hit.setdefault(text, []).append((start, start + size))
            owners.setdefault(text, set()).update(item)
    found = []
    for i, (text, words) in enumerate(zip(texts, split)):
        old = before[i] or {"spans": [], "items": [], "clean_text": None}
        row = {"n_words": len(words) - 1, **{k: old[k] for k in ("spans", "items", "clean_text")}}
        if i in hit:
            covered = merged([*hit[i], *((s["start"], s["end"]) for s in old["spans"])])
            row["spans"] = [{"start": start, "end": end} for start, end in covered]
            row["items"] = sorted({*old["items"], *owners[i]})
            row["clean_text"] = without(text, covered)
        found.append(row)
    return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def without(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text less everything from the first to the last word of each span."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(TO_WORDS))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]]).decode()


def finder(shared: Broadcast) -> Callable[..., Column]:
    """A column function that runs :func:`scan` over batches of texts."""

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            texts, before = texts.cast(pa.binary()).to_pylist(), before.to_pylist()
            rows = [row for a, b in slices(texts) for row in scan(texts[a:b], shared.value, before[a:b])]
            yield pa.array(rows, FOUND_TYPE)

    return find


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    into: str = "benchmark_hits",
    window: int = WINDOW,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add a struct column ``into`` that says where documents hold passages of test items.

    A passage is ``window`` consecutive words of an item, or all words of a shorter one;
    case (A-Z) and punctuation do not count. Fields: ``n_words``; ``spans``, the word
    positions covered (end exclusive, joined where they touch); ``items``, the ids of the
    items found, in order of their text; ``clean_text``, the text without the spans, or
    null if there are none. Null and empty texts have no words; items without words match
    nothing; an item without an id is listed as ''. Items that share an id count as one.
    A column of ``docs`` named ``into`` is replaced, all others stay.
    """
    spark = docs.sparkSession
    windows = stored(item_windows(benchmark, window, item_id_col, item_text_col), "benchmark-windows")
    size = windows.agg(F.sum(F.octet_length("words") + F.octet_length("item"))).first()[0] or 0
    parts = 1 + size // part_bytes
    result = docs.withColumn(into, F.lit(None).cast(FOUND))
    for part in range(parts):
        chosen = windows.where(F.pmod(F.xxhash64("words", "item"), F.lit(parts)) == part).toArrow()
        shared = spark.sparkContext.broadcast(
            WindowSet(chosen.column("words").cast(pa.binary()).to_pylist(), chosen.column("item").to_pylist())
        )

        if part:
            result = stored(result, "benchmark-hits")
        result = result.withColumn(into, finder(shared)(whole_text(text_col), F.col(into)))
    return result


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, window: int = WINDOW
) -> DataFrame:
    """``docs`` without the passages that test items share, or without the documents that hold any.

    All columns of ``docs`` stay as they are, but for ``text`` of documents that lose a passage.
    """
    found = unused_name(docs, "found")
    hits = benchmark_hits(docs, benchmark, found, window)
    if whole_documents:
        return hits.where(F.size(f"{found}.spans") == 0).drop(found)
    return hits.withColumn("text", F.coalesce(f"{found}.clean_text", "text")).drop(found)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those in passages of benchmark items, and which items these are."""
    docs = read_source(spark, root, "documents").select("doc_id", "text")
    found = F.col("found")
    n_hit = F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return benchmark_hits(docs, read_source(spark, root, "benchmark"), "found").select(
        "doc_id",
        found["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (F.size(found["spans"]) > 0).alias("contaminated"),
    )
