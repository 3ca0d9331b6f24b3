"""Finding stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period q (words q apart are equal) that holds at least four
periods and six words, and that no neighbouring word extends. Short periods are found by comparing
the text with itself q words on. For longer ones every scale k covers periods above k / 2 up to k:
of each k / 2 places in a row, the one whose next k words have the smallest hash is marked. Inside a run the
marks repeat at the distance of its period, so marks of equal hash at such a distance are seeds.
Each seed is extended word by word, and a repeated shorter period is left to its own scale.

Equal words are told by 64-bit hashes. Each text is read as a whole in one pass, and nothing is shuffled.
Defined results: null texts, empty ones and those without a run have no runs, and collapse to their words
joined by single spaces; repeated rows are judged one by one; a very long text is handled by itself; an
empty table gives no rows; other columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.word_arrays import Words, blocks, byte_codes, find_words, mixed

MIN_WORDS = 6
MIN_PERIODS = 4
#: Periods up to here are found by direct comparison; a power of two.
SHORT = 8
CODES = byte_codes(b"\t\n\v\f\r ")

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
RUNS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _sliding(best: np.ufunc, x: np.ndarray, size: int, fill: int) -> np.ndarray:
    """``best`` of every ``size`` consecutive values, from running values over blocks of that size."""
    n = len(x) - size + 1
    padded = np.full(-(-len(x) // size) * size, fill, x.dtype)
    padded[: len(x)] = x
    grid = padded.reshape(-1, size)
    ahead = best.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = best.accumulate(grid, axis=1).ravel()
    return best(ahead[:n], behind[size - 1 : size - 1 + n])


def _marks(grams: np.ndarray, size: int) -> np.ndarray:
    """Places that hold the smallest value of some ``size`` places in a row."""
    top = np.iinfo(np.uint64).max
    least = _sliding(np.minimum, grams, size, top)
    around = np.concatenate([np.zeros(size - 1, np.uint64), least, np.zeros(size - 1, np.uint64)])
    return np.flatnonzero(_sliding(np.maximum, around, size, 0) == grams)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values of a and b are equal."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        other = np.flatnonzero(a[at : min(n, at + step)] != b[at : min(n, at + step)])
        if len(other):
            return at + int(other[0])
        at, step = at + step, step * 2
    return n


def _is_smallest(x: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch with this period has no shorter one; a shorter one would divide it."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            part = period // factor
            if np.array_equal(x[start : start + period], x[start + part : start + part + period]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def _stretches(x: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and a period of all stretches that may be runs."""
    for lag in range(1, min(SHORT, longest // MIN_PERIODS) + 1):
        differ = np.concatenate([[-1], np.flatnonzero(x[lag:] != x[:-lag]), [len(x) - lag]])
        same = np.diff(differ) - 1
        for i in np.flatnonzero(same + lag >= max(MIN_WORDS, MIN_PERIODS * lag)).tolist():
            yield int(differ[i]) + 1, int(same[i]) + lag, lag
    grams, k = x, 1
    while MIN_PERIODS * (k // 2 + 1) <= longest and k < len(x):
        if k > SHORT:
            at = _marks(grams, k // 2)
            at = at[np.argsort(grams[at], kind="stable")]
            gap = np.diff(at)
            seeds = np.flatnonzero((grams[at[1:]] == grams[at[:-1]]) & (gap > k // 2) & (gap <= k))
            end: dict[int, int] = {}
            for start, lag in sorted(zip(at[seeds].tolist(), gap[seeds].tolist())):
                if start < end.get(lag, 0):
                    continue
                back = _agreeing(x[:start][::-1], x[: start + lag][::-1])
                length = back + _agreeing(x[start:], x[start + lag :]) + lag
                end[lag] = start - back + length - lag
                yield start - back, length, lag
        # From the next k words of each place to its next 2 k.
        grams = mixed(grams[:-k] + mixed(grams[k:]))
        k *= 2


def find_runs(x: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, by start, then period. No run is longer than ``longest``."""
    found = _stretches(x, len(x) if longest is None else longest)
    runs = [(s, n, q) for s, n, q in found if n >= max(MIN_WORDS, MIN_PERIODS * q) and _is_smallest(x, s, q)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _text_runs(words: Words) -> list[list[tuple[int, int, int]]]:
    """Runs of every text of a block, with word numbers that count from the text's start."""
    n = len(words.cuts) - 1
    # A value of its own ends every text, so no run goes on into the next.
    ends = mixed(np.arange(n, dtype=np.uint64) + np.uint64(1 << 60))
    x = np.insert(words.hashes, words.cuts[1:], ends)
    begins = words.cuts[:-1] + np.arange(n)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(n)]
    for start, length, period in find_runs(x, int(np.diff(words.cuts).max(initial=0))):
        of = int(np.searchsorted(begins, start, "right")) - 1
        runs[of].append((start - int(begins[of]), length, period))
    return runs


def _joined(data: np.ndarray, bounds: np.ndarray, words: Words, runs: list[list[tuple[int, int, int]]]) -> pa.Array:
    """The words of each text that no run repeats, joined by single spaces."""
    dropped = np.zeros(len(words.starts) + 1, np.int64)
    for cut, found in zip(words.cuts.tolist(), runs):
        for start, length, period in found:
            dropped[cut + start + period] += 1
            dropped[cut + start + length] -= 1
    kept = np.flatnonzero(np.cumsum(dropped)[:-1] == 0)
    text_of = np.searchsorted(words.cuts, kept, "right")
    # White space follows every word that is not the last of its text.
    spaces = words.stops[kept[:-1][text_of[1:] == text_of[:-1]]]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts[kept]] += 1
    edges[words.stops[kept]] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8) > 0
    taken[spaces] = True
    data = data.copy()
    data[spaces] = 32
    offsets = np.concatenate([[0], np.cumsum(taken)])[bounds].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[taken])])


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of docs, without its text, as ``row``, with its ``runs`` and its ``collapsed`` text.

    The collapsed text has only the first period of each run.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], [pa.array([], pa.binary())]
            for _, data, bounds in blocks(batch.column(1)):
                words = find_words(data, bounds, CODES)
                found = _text_runs(words)
                texts.append(_joined(data, bounds, words, found))
                runs.extend([dict(zip(("start", "length", "period"), run)) for run in some] for some in found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, RUNS_TYPE), pa.concat_arrays(texts)], ["row", "runs", "text"])

    others = F.struct(F.lit(0).alias("_"), *(docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text))
    rows = docs.select(others.alias("row"), docs[text].cast("binary").alias("text"))
    schema = rows.select("row", F.array().cast(RUNS).alias("runs"), "text").schema
    found = rows.mapInArrow(scan, schema)
    row = F.struct(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns) if c != text))
    return found.select(row.alias("row"), "runs", F.col("text").cast("string").alias("collapsed"))


def run_digests(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the shortest period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    found = with_runs(docs.select(id, text), text).withColumn("best", best)
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select(
        F.col("row")[id].alias(id),
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
