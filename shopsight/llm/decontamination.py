"""Finding passages of benchmark items in training documents.

Texts are compared word by word: A-Z in lower case, and words are runs of ASCII letters, digits and
characters outside ASCII. Every ten consecutive words of an item are a window; an item with fewer words is
one window. The hashes of all windows are broadcast and looked up for every window of every document;
hits are then compared as text, so a hash that two windows share marks nothing by mistake. Documents don't
move, however many of them share a passage.

Only a fixed number of windows is broadcast at a time. A larger benchmark is dealt into parts, and the
documents are scanned once for each part, with the same result.

Defined results: null and empty texts have no words and no hits; an item without words is found nowhere;
repeated items count once under their id, and an item with a null id marks passages but is not listed;
repeated documents are scanned one by one; a very long text is scanned by itself; an empty table of items
marks nothing, an empty table of documents gives no rows; other columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.scratch import stored
from shopsight.llm.word_arrays import Words, blocks, byte_codes, find_words, mixed, odd_numbers
from shopsight.sources.tables import input_path

WINDOW_WORDS = 10
#: About 100 MB in every Python worker.
WINDOWS_AT_ONCE = 500_000
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
CODES = byte_codes(SEPARATORS, fold_case=True)
PLAIN = bytes(32 if b in SEPARATORS else b + 32 if 65 <= b <= 90 else b for b in range(256))

PASSAGE = "struct<word:bigint,words:bigint,byte:bigint,bytes:bigint>"
PASSAGE_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("word", "words", "byte", "bytes")]))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, as far as there are so many."""
    n = max(0, len(words) - size + 1)
    places = odd_numbers(size, 2)
    return mixed(sum((words[k : k + n] * places[k] for k in range(size)), np.zeros(n, np.uint64)) + np.uint64(size))


class KnownWindows(NamedTuple):
    """Distinct windows by ascending hash; those of items[i] are listed from ``first[i]`` up to ``first[i + 1]``."""

    sizes: list[int]
    hashes: np.ndarray
    texts: list[bytes]
    first: list[int]
    items: list[str | None]
    possible: np.ndarray


def known_windows(rows: list[tuple[str, str | None]]) -> KnownWindows:
    """Look-up table of (window, item) pairs."""
    texts, first, items = [], [0], []
    for text, pairs in groupby(sorted(rows, key=itemgetter(0)), itemgetter(0)):
        texts.append(text.encode())
        items.extend(item for _, item in pairs)
        first.append(len(items))
    sizes = np.array([text.count(b" ") + 1 for text in texts], np.int64)
    hashes = np.zeros(len(texts), np.uint64)
    for size in set(sizes.tolist()):
        some = np.flatnonzero(sizes == size)
        data = b"".join(texts[i] for i in some)
        bounds = np.cumsum([0, *(len(texts[i]) for i in some)])
        found = find_words(np.frombuffer(data, np.uint8), bounds, CODES)
        hashes[some] = window_hashes(found.hashes, size)[found.cuts[:-1]]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    possible = np.zeros(1 << max(16, (16 * len(texts)).bit_length()), bool)
    possible[hashes & np.uint64(len(possible) - 1)] = True
    spans = [(first[i], first[i + 1]) for i in order]
    ordered = [items[a:b] for a, b in spans]
    return KnownWindows(
        sorted(set(sizes.tolist())),
        hashes,
        [texts[i] for i in order],
        np.cumsum([0, *map(len, ordered)]).tolist(),
        [item for some in ordered for item in some],
        possible,
    )


def item_windows(benchmark: DataFrame, id: str = "item_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct pairs of ``window``, plain words joined by spaces, and ``item``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = plain_words(value.as_py() or b"")
                windows = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
                yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array([item] * len(windows), pa.string())], ["window", "item"])

    items = benchmark.select(benchmark[id].cast("string").alias("item"), benchmark[text].cast("binary").alias("text"))
    pairs = items.mapInArrow(cut, "window binary, item string")
    return pairs.select(F.col("window").cast("string").alias("window"), "item").distinct()


def _hits(known: KnownWindows, data: np.ndarray, words: Words) -> Iterator[tuple[int, int, int]]:
    """First word, number of words and window number of every known window in a block of texts."""
    text_of = np.repeat(np.arange(len(words.cuts) - 1), np.diff(words.cuts))
    for size in known.sizes:
        hashes = window_hashes(words.hashes, size)
        at = np.flatnonzero(known.possible[hashes & np.uint64(len(known.possible) - 1)])
        at = at[text_of[at] == text_of[at + size - 1]]
        window = np.searchsorted(known.hashes, hashes[at])
        inside = window < len(known.hashes)
        at, window = at[inside], window[inside]
        equal = known.hashes[window] == hashes[at]
        for i, w in zip(at[equal].tolist(), window[equal].tolist()):
            text = b" ".join(plain_words(data[words.starts[i] : words.stops[i + size - 1]].tobytes()))
            while w < len(known.texts) and known.hashes[w] == hashes[i]:
                if known.texts[w] == text:
                    yield i, size, w
                w += 1


def _scan(rows: DataFrame, pairs: list[tuple[str, str | None]]) -> DataFrame:
    """Add the passages and items of some windows to those that rows have."""
    shared = rows.sparkSession.sparkContext.broadcast(known_windows(pairs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            n_words, passages, items = [], [], []
            before = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for at, data, bounds in blocks(batch.column(1)):
                words = find_words(data, bounds, CODES)
                edges = np.zeros(len(words.starts) + 1, np.int64)
                found: dict[int, set[str | None]] = {}
                for i, size, w in _hits(known, data, words):
                    edges[i] += 1
                    edges[i + size] -= 1
                    of = int(np.searchsorted(words.cuts, i, "right")) - 1
                    found.setdefault(of, set()).update(known.items[known.first[w] : known.first[w + 1]])
                cuts = words.cuts.tolist()
                for t, old in enumerate(before[0][at : at + len(bounds) - 1]):
                    for p in old:
                        edges[cuts[t] + p["word"]] += 1
                        edges[cuts[t] + p["word"] + p["words"]] -= 1
                marked = np.cumsum(edges) > 0
                for t, old in enumerate(before[0][at : at + len(bounds) - 1]):
                    n_words.append(cuts[t + 1] - cuts[t])
                    passages.append(_passages(marked, words, bounds, t) if old or t in found else [])
                    items.append(sorted({*before[1][at + t], *found.get(t, ())} - {None}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(passages, PASSAGE_TYPE), pa.array(items, pa.list_(pa.string()))],
                batch.schema.names,
            )

    return rows.mapInArrow(scan, rows.schema)


def _passages(marked: np.ndarray, words: Words, bounds: np.ndarray, t: int) -> list[dict[str, int]]:
    """Stretches of marked words of text t."""
    a, b = int(words.cuts[t]), int(words.cuts[t + 1])
    turns = np.flatnonzero(np.diff(np.concatenate([[False], marked[a:b], [False]]).astype(np.int8))).tolist()
    return [
        {
            "word": i,
            "words": j - i,
            "byte": int(words.starts[a + i] - bounds[t]),
            "bytes": int(words.stops[a + j - 1] - words.starts[a + i]),
        }
        for i, j in zip(turns[::2], turns[1::2])
    ]


def scanned(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    size: int = WINDOW_WORDS,
    windows_at_once: int = WINDOWS_AT_ONCE,
) -> DataFrame:
    """Every row of docs as ``row``, with its words, hit words, passages and the ids of the items found in it.

    A passage is a longest stretch of hit words: its first word and byte, and how many follow.
    """
    pairs = stored(item_windows(benchmark, item_id, item_text, size), "benchmark-windows")
    parts = max(1, -(-pairs.count() // windows_at_once))
    others = [docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text]
    rows = docs.select(
        F.struct(F.lit(0).alias("none"), *others).alias("others"),
        docs[text].cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(f"array<{PASSAGE}>").alias("passages"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    for part in range(parts):
        of_part = pairs.where(F.pmod(F.xxhash64("window", "item"), F.lit(parts)) == part)
        rows = _scan(rows, [tuple(r) for r in of_part.collect()])
        rows = stored(rows, "scanned") if parts > 1 else rows
    columns = (F.col("text").cast("string") if c == text else F.col(f"others.c{i}") for i, c in enumerate(docs.columns))
    row = F.struct(*(value.alias(c) for value, c in zip(columns, docs.columns)))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["words"])
    return rows.select(row.alias("row"), "n_words", n_hit.alias("n_hit"), "passages", "item_ids")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """docs without those that hold any passage of the benchmark."""
    return scanned(docs, benchmark, **options).where(F.col("n_hit") == 0).select("row.*")


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """docs with the passages of the benchmark cut out of their texts."""
    found = scanned(docs, benchmark, text, **options)
    data = F.col("row")[text].cast("binary")
    begin = F.concat(F.transform("passages", lambda p: p["byte"]), F.array(F.octet_length(data).cast("long")))
    end = F.concat(F.array(F.lit(0).cast("long")), F.transform("passages", lambda p: p["byte"] + p["bytes"]))
    kept = F.zip_with(end, begin, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    clean = F.when(F.size("passages") > 0, F.array_join(kept, "")).otherwise(F.col("row")[text])
    return found.select(*((clean if c == text else F.col("row")[c]).alias(c) for c in docs.columns))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document of the corpus stems from the benchmark, and from which items."""
    found = scanned(spark.read.parquet(input_path(root, "documents")).select("doc_id", "text"), spark.read.parquet(input_path(root, "benchmark")))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "passages",
    )
