"""Line-first cleaning: judge every line, remove the failures, reject documents that lose too much.

A line fails when it

- is no sentence: it neither ends like one (``.``, ``!``, ``?``, ``…``, ``:`` or ``;``, or their
  like in other scripts, closing quotes allowed) nor breaks off after a whole one,
- shouts: over a third of its words carry a run of two or more ``!`` or ``?``,
- is navigation: at least one ``|``, ``»``, ``›`` or ``•`` for every four words,
- is boilerplate: special characters make over a twentieth of it, or stock phrases of web templates
  at least a tenth. A long paragraph that mentions one stays.

Blank lines carry no text and stay. A document is rejected when the failing lines hold over half of
its characters, or when it fails one of the base rules: under 20 words, or over 30 % of its words
inside passages of eight words that the document repeats. Everything is built from Spark SQL
functions on one row at a time, so a hot source or a very long text needs no shuffle.

Defined results: a null text counts as an empty one and fails the word count; repeated rows and ties
are judged one by one; an empty table stays empty; extra columns, of any name, pass through
``clean_documents`` untouched.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.columns import count_chars, let, words
from shopsight.sources.tables import input_path

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•"
UNUSUAL = r"[!?]{2}|[|»›•#*$%&<>]"
#: Full stops and question marks of Indic, Arabic, Ethiopic, Armenian, Burmese and Khmer script, and of Chinese and Japanese.
STOPS = "।॥۔؟።፧։။។"
WIDE_STOPS = "。！？"
SENTENCE_BREAK = rf"[.!?…{STOPS}][\"'”’»)\]]* [^\x20\x09-\x0D]|[{WIDE_STOPS}][\"'”’»)\]」』）]*[^\x20\x09-\x0D\"'”’»)\]」』）]"
SENTENCE_END = rf"[.!?…:;؛：；{STOPS}{WIDE_STOPS}][\"'”’»)\]」』）]*[\x20\x09-\x0D]*$"
STOCK_PHRASES = (
    "lorem ipsum",
    "javascript",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "use of cookies",
    "all rights reserved",
    "click here",
    "read more",
    "subscribe to our",
)
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST = 0.5


def line_passes(line: Column) -> Column:
    """Whether one line passes the punctuation, navigation and boilerplate rules."""
    blank = ~line.rlike(r"[^\x20\x09-\x0D]")
    fails = let(F.lower(line), is_stock_phrase) | (line.rlike(UNUSUAL) & overuses_marks(line))
    return blank | ((line.rlike(SENTENCE_END) | line.rlike(SENTENCE_BREAK)) & ~fails)


def overuses_marks(line: Column) -> Column:
    """Shouting, navigation and symbol rules; only a line with such a mark can fail them."""
    n_words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    shouts = F.regexp_count(line, F.lit(r"[!?]{2,}")) * 3 > n_words
    separators = count_chars(line, SEPARATORS)
    navigation = (separators > 0) & (separators * 4 >= n_words)
    return shouts | navigation | (count_chars(line, SYMBOLS) * 20 > F.length(line))


def is_stock_phrase(line: Column) -> Column:
    """Whether stock phrases make up a good part of a line in lower case."""
    rest = F.regexp_replace(line, "|".join(STOCK_PHRASES), "")
    return reduce(or_, [line.contains(phrase) for phrase in STOCK_PHRASES]) & ((F.length(line) - F.length(rest)) * 10 >= F.length(line))


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words inside passages of ``window`` words that occur twice or more in the text."""
    n = F.size(tokens)

    def passages(hashes: Column) -> Column:
        starts = F.when(n >= window, F.sequence(F.lit(0), n - window)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))

        def repeats(ordered: Column) -> Column:
            again = F.filter(
                ordered,
                lambda x, i: F.coalesce(x.key == F.get(ordered, i - 1).key, F.lit(False))
                | F.coalesce(x.key == F.get(ordered, i + 1).key, F.lit(False)),
            )
            return F.sort_array(F.transform(again, lambda x: x["at"]))

        def total(starts: Column) -> Column:
            steps = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(window)), F.lit(window)))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return let(let(placed, repeats), total)

    return let(
        let(F.transform(tokens, lambda w: F.xxhash64(w)), passages),
        lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(covered(keys)),
    )


def measures(text: Column) -> Column:
    """The base counts, the cleaned text and the share of characters lost, as one struct."""
    body = F.coalesce(text, F.lit(""))
    lines = F.split(body, "\n")

    def counted(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            count_chars(body, SYMBOLS).cast("long").alias("n_symbols"),
            let(
                F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                lambda filled: F.size(filled) - F.size(F.array_distinct(filled)),
            ).cast("long").alias("n_dup_lines"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"),
        )

    return let(words(text), counted)


def judged(docs: DataFrame, text: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """Every row of docs as ``row``, with its measures and the verdict ``kept``."""
    # A generated row is measured once; Spark would repeat a projected expression in later filters.
    rows = docs.select(F.struct("*").alias("row"), F.inline(F.array(measures(docs[text]))))
    body = F.length(F.coalesce(F.col("row")[text], F.lit("")))
    lost = F.when(body == 0, F.lit(0.0)).otherwise(1 - F.length("clean_text") / body)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        rows.withColumn("lost_share", lost)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost))
    )


def clean_documents(docs: DataFrame, text: str = "text", length: str | None = "n_chars", max_lost: float = MAX_LOST) -> DataFrame:
    """The documents that pass, without their failing lines; same columns, ``length`` brought up to date."""
    kept = judged(docs, text, max_lost).where("kept")
    new = {text: F.col("clean_text")}
    if length in docs.columns:
        new[length] = F.length("clean_text").cast(docs.schema[length].dataType)
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the corpus and report the counts behind the verdict."""
    docs = spark.read.parquet(input_path(root, "documents"))
    return judged(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )
