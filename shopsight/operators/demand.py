"""What searches lead to, and which of them the catalogue can't answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import SESSION_KEY
from shopsight.functions.codes import flag
from shopsight.functions.text import clean_text, tokens

OUTCOMES = {"n_clicked": "product_clicked_dummy", "n_carted": "add_to_cart_dummy", "n_ordered": "transaction_dummy"}


def search_outcomes(searches: DataFrame, funnel: DataFrame) -> DataFrame:
    """Per vertical and cleaned term: its searching sessions, and how many of them clicked, filled the cart and ordered.

    The funnel is reduced to one row per session and vertical, and the searches to their distinct
    terms, before the two meet. Repeated rows on either side therefore change nothing.
    """
    visit = [*SESSION_KEY, "vertical"]
    terms = searches.where(F.col("search").isNotNull()).select(*visit, clean_text("search").alias("term"))
    terms = terms.where(F.col("term") != "").distinct()
    steps = funnel.groupBy(*visit).agg(*(F.max(flag(F.col(c) > 0)).alias(name) for name, c in OUTCOMES.items()))
    counts = (F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in OUTCOMES)
    return terms.join(steps, visit, "left").groupBy("vertical", "term").agg(F.count("*").alias("n_sessions"), *counts)


def _looked_up(terms: DataFrame, listed: DataFrame, term: str) -> DataFrame:
    """Distinct terms with their words (``wanted``), those listed nowhere, and the one listed under the fewest texts."""
    frequency = listed.groupBy("word").agg(F.count("*").alias("n_texts"))
    wanted = terms.select(term).distinct().select(term, F.array_distinct(tokens(term)).alias("wanted"))
    words = wanted.select(term, "wanted", F.explode("wanted").alias("word")).join(frequency, "word", "left")
    return words.groupBy(term).agg(
        F.first("wanted").alias("wanted"),
        F.array_sort(F.collect_list(F.when(F.col("n_texts").isNull(), F.col("word")))).alias("unknown_words"),
        F.min_by("word", F.struct("n_texts", "word")).alias("word"),
    )


def _has_all() -> F.Column:
    return F.size(F.array_except("wanted", "held")) == 0


def answering_texts(terms: DataFrame, listed: DataFrame, term: str = "term") -> DataFrame:
    """Each distinct term with every text that has all its words, looked up under the rarest; ``listed`` holds ``word, held``."""
    known = _looked_up(terms, listed, term).where(F.size("unknown_words") == 0)
    return known.join(listed, "word").where(_has_all()).drop("word", "wanted", "unknown_words")


def unanswered(terms: DataFrame, texts: DataFrame, term: str = "term", text: str = "text") -> DataFrame:
    """Rows of terms whose words no single text holds, with those of their words that no text holds at all.

    Every text is listed under its words. A term is looked up under the rarest of its words only, and the
    search for it ends with the first text that has all others, so terms and texts are never paired off. A term
    of one known word needs no search. ``unknown_words`` is in code-point order, and empty if all words are known.
    """
    held = texts.select(F.array_distinct(tokens(text)).alias("held")).distinct()
    listed = held.select(F.explode("held").alias("word"), "held")
    looked_up = _looked_up(terms, listed, term)
    several = looked_up.where((F.size("unknown_words") == 0) & (F.size("wanted") > 1))
    missed = several.join(listed, (several["word"] == listed["word"]) & _has_all(), "left_anti")
    open_terms = looked_up.where(F.size("unknown_words") > 0).select(term, "unknown_words")
    return terms.join(open_terms.unionByName(missed.select(term, "unknown_words")), term)


def demand_by_category(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Searches, and accounts making them, that some product of each category answers, at every level of the tree.

    ``searches`` holds ``user_id, term``, ``products`` ``text, category``. Terms are matched with categories first,
    each pair once; searches are counted per account and term before they meet the pairs.
    """
    levels = F.split("category", " > ")
    paths = F.transform(F.sequence(F.lit(1), F.size(levels)), lambda n: F.array_join(F.slice(levels, 1, n), " > "))
    held = products.select(F.array_distinct(tokens("text")).alias("held"), paths.alias("paths")).distinct()
    listed = held.select(F.explode("held").alias("word"), "held", "paths")
    counts = searches.groupBy("user_id", "term").agg(F.count("*").alias("n"))
    terms = _looked_up(counts, listed, "term").where(F.size("unknown_words") == 0)

    by_word = listed.select("word", F.explode("paths").alias("category")).distinct()
    of_one_word = terms.where(F.size("wanted") == 1).join(by_word, "word").select("term", "category")
    several = terms.where(F.size("wanted") > 1)
    of_several = several.join(listed, (several["word"] == listed["word"]) & _has_all())
    pairs = of_one_word.unionByName(of_several.select("term", F.explode("paths").alias("category")).distinct())
    found = counts.join(pairs, "term").groupBy("category").agg(F.sum("n").alias("n_searches"), F.count_distinct("user_id").alias("n_users"))
    return found.select("category", F.size(levels).alias("level"), "n_searches", "n_users")
