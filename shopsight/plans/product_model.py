"""Product-model jobs: catalogue preparation, cleaning, vectors and neighbours.

Stand-in vectors (an MD5 digest per word) make every vector job exactly
checkable without a trained model; the learned path trains Word2Vec on the
cleaned catalogue and swaps the learned table in.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.config import DEFAULT_COUNTRY_ID, DEFAULT_WINDOW, GROCERY_LINES, AnalysisWindow
from shopsight.functions.text import clean_text as clean_expr
from shopsight.functions.text import tokens
from shopsight.functions.vectors import STAND_IN_DIM, is_zero
from shopsight.operators import catalog as cat
from shopsight.operators import embeddings as emb
from shopsight.operators import neighbours as nb
from shopsight.operators.corrections import search_corrections as _corrections
from shopsight.operators.index import SimilarityIndex
from shopsight.operators.quality import column_profile
from shopsight.operators.subword_model import train_subword_vectors as _train_subwords
from shopsight.operators.word_model import train_word_vectors as _train
from shopsight.plans import marketplace
from shopsight.sources.storage import (
    VersionedTable,
    data_store,
    export_corpus,
    load_word_vectors,
    path_state,
    read_corpus,
    replace_table,
    run_folder,
    save_word_vectors,
)
from shopsight.sources.tables import input_path, read_input

LEARNED_DIM = 100
NEIGHBOURS = 10
#: Ids that a stored index keeps for each product name, and so the most neighbours it can give.
INDEXED_IDS = 100


def stager(spark: SparkSession, job: str):
    """Stores intermediate tables of one run under its work folder and reads them back."""
    folder = run_folder(spark, job)

    def stage(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    return stage


# ---------------------------------------------------------------- catalogue


def catalog_scan(spark: SparkSession, root: str, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return cat.catalog_scan(read_input(spark, root, "products"), country_id)


def catalog_prepare(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return cat.catalog_prepare(catalog_scan(spark, root, country_id))


def catalog_profile(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return column_profile(catalog_scan(spark, root, country_id), distinct=False)


def catalog_sample(spark, root, n: int = 5, seed: int = 0, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return cat.catalog_sample(catalog_scan(spark, root, country_id), n, seed)


def fold_accents(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return cat.folded_names(catalog_prepare(spark, root, country_id))


def clean_text(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return cat.cleaned_names(catalog_prepare(spark, root, country_id))


def clean_text_capped(spark, root, country_id: int = DEFAULT_COUNTRY_ID, cap: int = 32) -> DataFrame:
    """Cleaning with steps 1, 3 and 4 stopped after ``cap`` replacements each."""
    return cat.cleaned_names(catalog_prepare(spark, root, country_id), max_replacements=cap)


def full_text(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return cat.full_texts(catalog_prepare(spark, root, country_id))


def catalog_id_problems(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return cat.id_problems(catalog_scan(spark, root, country_id))


def quarantine_catalog_ids(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    """Write the id problem rows to a quarantine table and read them back.

    Indexing is unaffected by the quarantine: it keeps one row per numeric id
    (the smallest by text, name, id and category) and skips missing ids.
    """
    store = data_store(spark, root)
    replace_table(catalog_id_problems(spark, root, country_id), store, "catalog_id_problems")
    return VersionedTable(store, "catalog_id_problems").read(spark)


def product_name_collisions(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return cat.name_collisions(catalog_prepare(spark, root, country_id))


def name_ngram_counts(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return cat.ngram_counts(clean_text(spark, root, country_id))


def catalog_corpus(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    """Export the cleaned names as a one-column CSV and return the exported texts."""
    store = data_store(spark, root)
    texts = cat.corpus(catalog_prepare(spark, root, country_id))
    export_corpus(texts, store)
    return read_corpus(spark, store).select(F.coalesce("text", F.lit("")).alias("text"))


# ---------------------------------------------------------------- stand-in vectors


def stand_in_word_vectors(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return emb.stand_in_vectors(emb.vocabulary(clean_text(spark, root, country_id)))


def _embedded_rows(prepared: DataFrame, word_vectors: DataFrame, dim: int) -> DataFrame:
    rows = prepared.withColumn("text", clean_expr("product_name"))
    vectors = emb.text_vectors(rows.select("text"), word_vectors, dim)
    return rows.join(vectors, "text", "left")


def _stored_stand_ins(spark: SparkSession, prepared: DataFrame, job: str) -> DataFrame:
    """Stand-in vectors of the catalogue's words, stored so that a join can split frequent words."""
    words = emb.vocabulary(prepared.select(clean_expr("product_name").alias("clean")))
    return stager(spark, job)(emb.stand_in_vectors(words), "word_vectors")


def embed_texts(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    prepared = catalog_prepare(spark, root, country_id)
    words = _stored_stand_ins(spark, prepared, "embed_texts")
    return _embedded_rows(prepared, words, STAND_IN_DIM).select("product_id", "numeric_id", "text", "vector")


def indexed_products(embedded: DataFrame) -> DataFrame:
    """One row per non-NULL numeric id, the smallest by text, name, id and category;
    products whose vector is zero are left out of the index."""
    rows = emb.representative_rows(
        embedded, "numeric_id", ["text", "product_name", "product_id", "category"], ["vector"]
    )
    return rows.where(~is_zero("vector"))


def _stand_in_index_rows(spark, root, country_id):
    prepared = catalog_prepare(spark, root, country_id)
    words = _stored_stand_ins(spark, prepared, "index_rows")
    return indexed_products(_embedded_rows(prepared, words, STAND_IN_DIM)), words


def _text_tables(indexed: DataFrame, k: int):
    item_texts = indexed.select("text", "vector").dropDuplicates(["text"])
    item_ids = emb.smallest_ids(indexed, "text", "numeric_id", k)
    return item_texts, item_ids


def _per_product(products: DataFrame, by_text: DataFrame) -> DataFrame:
    probes = products.select(F.col("numeric_id").alias("probe_id"), F.col("text").alias("probe"))
    return probes.join(by_text, "probe", "inner").select("probe_id", "rank", "product_id", "distance")


def _wanted(indexed: DataFrame, product_ids: list[int] | None) -> DataFrame:
    return indexed if product_ids is None else indexed.where(F.col("numeric_id").isin(product_ids))


def _probe_texts(products: DataFrame) -> DataFrame:
    return products.select(F.col("text").alias("probe"), "vector").dropDuplicates(["probe"])


def exact_neighbours(indexed: DataFrame, k: int = NEIGHBOURS, product_ids: list[int] | None = None) -> DataFrame:
    """The k nearest products of each product, or of those in ``product_ids``."""
    item_texts, item_ids = _text_tables(indexed, k)
    products = _wanted(indexed, product_ids)
    return _per_product(products, nb.nearest_by_text(_probe_texts(products), item_texts, item_ids, k))


def approximate_neighbours(
    indexed: DataFrame, index: SimilarityIndex, k: int = NEIGHBOURS, product_ids: list[int] | None = None
) -> DataFrame:
    """As :func:`exact_neighbours`, through a similarity index."""
    products = _wanted(indexed, product_ids)
    return _per_product(products, index.search(_probe_texts(products), k))


def _staged_index_rows(spark, root, country_id, job: str) -> DataFrame:
    indexed, _ = _stand_in_index_rows(spark, root, country_id)
    return stager(spark, job)(indexed, "indexed_products")


def nearest_items(
    spark, root, country_id: int = DEFAULT_COUNTRY_ID, k: int = NEIGHBOURS, product_ids: list[int] | None = None
) -> DataFrame:
    return exact_neighbours(_staged_index_rows(spark, root, country_id, "nearest_items"), k, product_ids)


def nearest_items_ann(
    spark, root, country_id: int = DEFAULT_COUNTRY_ID, k: int = NEIGHBOURS, product_ids: list[int] | None = None
) -> DataFrame:
    indexed = _staged_index_rows(spark, root, country_id, "nearest_items_ann")
    index = SimilarityIndex.build(*_text_tables(indexed, k), run_folder(spark, "similarity_index"))
    return approximate_neighbours(indexed, index, k, product_ids)


def describe(neighbours: DataFrame, indexed: DataFrame) -> DataFrame:
    """Adds the neighbour's catalogue name and category, looked up by product id."""
    names = indexed.select(F.col("numeric_id").alias("product_id"), "product_name", "category")
    return neighbours.join(names, "product_id", "left").select(
        "probe_id", "rank", "product_id", "distance", "product_name", "category"
    )


def describe_neighbours(spark, root, country_id: int = DEFAULT_COUNTRY_ID, k: int = NEIGHBOURS) -> DataFrame:
    indexed = _staged_index_rows(spark, root, country_id, "describe_neighbours")
    return describe(exact_neighbours(indexed, k), indexed)


def similarity_index(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    """Build and store the index over stand-in product vectors; returns the products of every cell as stored."""
    indexed = _staged_index_rows(spark, root, country_id, "similarity_index")
    index = SimilarityIndex.build(*_text_tables(indexed, NEIGHBOURS), run_folder(spark, "similarity_index"))
    return index.items.select("cell", "text", F.explode("ids").alias("product_id"))


def similar_words(
    spark, root, country_id: int = DEFAULT_COUNTRY_ID, k: int = NEIGHBOURS, words: list[str] | None = None
) -> DataFrame:
    """The k most similar words of each catalogue word, or of those in ``words``."""
    vectors = _stored_stand_ins(spark, catalog_prepare(spark, root, country_id), "similar_words")
    return nb.similar_words(vectors, k, probes=None if words is None else vectors.where(F.col("word").isin(words)))


def search_texts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL search values of both search tables, as typed."""
    menu = read_input(spark, root, "menu_searches").select("search")
    nested = read_input(spark, root, "nested_searches").select("search")
    return menu.unionByName(nested).where(F.col("search").isNotNull()).distinct()


def subword_vectors(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    words = search_texts(spark, root).select(F.explode(tokens("search")).alias("word")).distinct()
    return emb.subword_vectors(words, stand_in_word_vectors(spark, root, country_id), STAND_IN_DIM)


def query_vectors(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    words = stand_in_word_vectors(spark, root, country_id)
    return emb.query_vectors(search_texts(spark, root), words, STAND_IN_DIM, stage=stager(spark, "query_vectors"))


def match_searches(queries: DataFrame, indexed: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Per search text with a non-zero vector, the k nearest indexed products."""
    item_texts, item_ids = _text_tables(indexed, k)
    probes = queries.where(~is_zero("vector")).select(F.col("search").alias("probe"), "vector")
    return nb.nearest_by_text(probes, item_texts, item_ids, k).withColumnRenamed("probe", "search")


def search_product_matches(spark, root, country_id: int = DEFAULT_COUNTRY_ID, k: int = NEIGHBOURS) -> DataFrame:
    stage = stager(spark, "search_product_matches")
    indexed, words = _stand_in_index_rows(spark, root, country_id)
    queries = emb.query_vectors(search_texts(spark, root), words, STAND_IN_DIM, stage=stage)
    return match_searches(stage(queries, "query_vectors"), stage(indexed, "indexed_products"), k)


def word_vectors_roundtrip(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    """Save the stand-in vector table by path, then load it back by path."""
    path = run_folder(spark, "word_vectors") + "/vectors"
    save_word_vectors(stand_in_word_vectors(spark, root, country_id), path)
    return load_word_vectors(spark, path)


# ---------------------------------------------------------------- learned vectors


def model_store(spark, root, country_id: int = DEFAULT_COUNTRY_ID) -> str:
    """The folder that keeps a data set's learned model until its catalogue changes."""
    state = path_state(spark, input_path(root, "products"))
    return f"{data_store(spark, root)}/model-{country_id}-{state}"


def train_word_vectors(spark, root, country_id: int = DEFAULT_COUNTRY_ID, store: str | None = None) -> DataFrame:
    """Train on the cleaned catalogue and replace the stored vectors.

    The other learned jobs load what is stored, and train only if there is nothing. ``store`` is a folder
    for the model, by default that of :func:`model_store`.
    """
    table = VersionedTable(store or model_store(spark, root, country_id), "word_vectors")
    table.write(_train(cat.corpus(catalog_prepare(spark, root, country_id))))
    return table.read(spark)


def train_subword_vectors(spark, root, country_id: int = DEFAULT_COUNTRY_ID, store: str | None = None) -> DataFrame:
    """Train vectors for words and their letter sequences on the cleaned catalogue, and replace the stored ones."""
    table = VersionedTable(store or model_store(spark, root, country_id), "subword_vectors")
    texts = cat.corpus(catalog_prepare(spark, root, country_id))
    table.write(_train_subwords(texts, stager(spark, "train_subword_vectors")))
    return table.read(spark)


def _word_vectors(spark, root, country_id, store: str) -> tuple[DataFrame, str]:
    """The stored word vectors, newly trained if there are none, and the folder for what is derived from them."""
    table = VersionedTable(store, "word_vectors")
    if not table.versions(spark):
        train_word_vectors(spark, root, country_id, store)
    return table.read(spark), f"{store}/from-{table.versions(spark)[-1]}"


def learned_product_vectors(
    prepared: DataFrame, word_vectors: DataFrame, dim: int = LEARNED_DIM, stage=None
) -> DataFrame:
    """Indexed products with their learned vector (subword-backed mean of unit words)."""
    rows = prepared.withColumn("text", clean_expr("product_name"))
    picked = emb.representative_rows(
        rows, "numeric_id", ["text", "product_name", "product_id", "category"], []
    )
    vectors = emb.query_vectors(picked.select(F.col("text").alias("search")), word_vectors, dim, stage=stage)
    vector = F.coalesce("vector", F.array_repeat(F.lit(0.0), dim)).cast("array<float>")
    return picked.join(vectors.withColumnRenamed("search", "text"), "text", "left").select(
        "numeric_id", "text", "product_name", "category", vector.alias("vector")
    )


def _stored_products(spark, root, country_id, store: str) -> tuple[DataFrame, DataFrame, str]:
    """Stored word vectors and product vectors, made first if there are none, and their folder."""
    words, folder = _word_vectors(spark, root, country_id, store)
    table = VersionedTable(folder, "product_vectors")
    if not table.versions(spark):
        prepared = catalog_prepare(spark, root, country_id)
        table.write(learned_product_vectors(prepared, words, stage=stager(spark, "product_vectors")))
    return words, table.read(spark), folder


def _stored_index(spark, indexed: DataFrame, folder: str, k: int) -> SimilarityIndex:
    """The index over stored product vectors, built first if there is none."""
    if k > INDEXED_IDS:
        raise ValueError(f"a stored index gives at most {INDEXED_IDS} neighbours, not {k}")
    current = VersionedTable(folder, "current_index")
    if not current.versions(spark):
        path = f"{folder}/indexes/{uuid4().hex}"
        SimilarityIndex.build(*_text_tables(indexed, INDEXED_IDS), path)
        current.write(spark.createDataFrame([(path,)], "path string"))
    return SimilarityIndex.load(spark, current.read(spark).first()["path"])


def product_vectors(spark, root, country_id: int = DEFAULT_COUNTRY_ID, store: str | None = None) -> DataFrame:
    _, products, _ = _stored_products(spark, root, country_id, store or model_store(spark, root, country_id))
    return products.select(F.col("numeric_id").alias("product_id"), "text", "vector")


def learned_similar_words(
    spark, root, country_id: int = DEFAULT_COUNTRY_ID, k: int = NEIGHBOURS, store: str | None = None
) -> DataFrame:
    words, _ = _word_vectors(spark, root, country_id, store or model_store(spark, root, country_id))
    return nb.similar_words(words, k)


def similar_products(
    spark,
    root,
    country_id: int = DEFAULT_COUNTRY_ID,
    k: int = NEIGHBOURS,
    store: str | None = None,
    product_ids: list[int] | None = None,
) -> DataFrame:
    """Catalogue to similar products: export, train, embed, index, search, describe.

    What is stored already is used again: the word vectors, the product vectors and the index. ``product_ids``
    limits the search to some products; :func:`products_like` searches the same index for free text.
    """
    store = store or model_store(spark, root, country_id)
    if not VersionedTable(store, "corpus").versions(spark):
        export_corpus(cat.corpus(catalog_prepare(spark, root, country_id)), store)
    _, products, folder = _stored_products(spark, root, country_id, store)
    indexed = products.where(~is_zero("vector"))
    return describe(approximate_neighbours(indexed, _stored_index(spark, indexed, folder, k), k, product_ids), indexed)


def products_like(
    spark, root, texts: list[str], country_id: int = DEFAULT_COUNTRY_ID, k: int = NEIGHBOURS, store: str | None = None
) -> DataFrame:
    """The k nearest products of each search text, from the stored index."""
    words, products, folder = _stored_products(spark, root, country_id, store or model_store(spark, root, country_id))
    searches = spark.createDataFrame([(text,) for text in set(texts)], "search string")
    stage = stager(spark, "products_like")
    probes = stage(emb.query_vectors(searches, words, LEARNED_DIM, stage=stage), "query_vectors").where(~is_zero("vector"))
    index = _stored_index(spark, products.where(~is_zero("vector")), folder, k)
    return index.search(probes.withColumnRenamed("search", "probe"), k).withColumnRenamed("probe", "search")


def probe_neighbours(
    spark,
    root,
    word: str = "aceite",
    product_id: int | None = None,
    text: str = "coca cola light",
    country_id: int = DEFAULT_COUNTRY_ID,
    k: int = NEIGHBOURS,
    store: str | None = None,
) -> DataFrame:
    """The exact neighbours of one word, one product and one free text in the stored model.

    The product is by default the one with the smallest id. The stored words and the stored products are
    scanned once each; nothing is trained or indexed unless nothing is stored.
    """
    words, products, _ = _stored_products(spark, root, country_id, store or model_store(spark, root, country_id))
    typed = spark.createDataFrame([(word,), (text,)], "search string")
    vectors = {r.search: r.vector for r in emb.query_vectors(typed, words, LEARNED_DIM, stage=stager(spark, "probes")).collect()}
    indexed = products.where(~is_zero("vector"))
    chosen = indexed if product_id is None else indexed.where(F.col("numeric_id") == product_id)
    product = chosen.orderBy("numeric_id").select("numeric_id", "vector").limit(1).collect()

    similar = nb.nearest_to_given([(word, vectors[word])], words, "word", k, exclude_self=True)
    # The kind goes along with the name, as a text may read like a product id.
    probes = [(f"product {r.numeric_id}", r.vector) for r in product] + [(f"text {text}", vectors[text])]
    names = indexed.select(F.col("numeric_id").alias("neighbor"), "product_name")
    near = nb.nearest_to_given(probes, indexed, "numeric_id", k).join(names, "neighbor")
    kind, name = F.substring_index("probe", " ", 1), F.expr("substring(probe, instr(probe, ' ') + 1)")
    near = near.select(kind.alias("probe_kind"), name.alias("probe"), "rank", F.col("neighbor").cast("string").alias("neighbor"), "cosine", "product_name")
    return similar.select(
        F.lit("word").alias("probe_kind"), "probe", "rank", "neighbor", "cosine", F.lit(None).cast("string").alias("product_name")
    ).unionByName(near)


def search_corrections(
    spark, root, window: AnalysisWindow = DEFAULT_WINDOW, country_id: int = DEFAULT_COUNTRY_ID, verticals=GROCERY_LINES
) -> DataFrame:
    """Did you mean: the catalogue's spelling of grocery search terms with unknown words."""
    rows = marketplace.unified_searches(spark, root, window).where(F.col("vertical").isin(*verticals) & F.col("search").isNotNull())
    terms = rows.groupBy(clean_expr("search").alias("term")).agg(F.count("*").alias("n_searches")).where(F.col("term") != "")
    texts = cat.corpus(catalog_prepare(spark, root, country_id))
    return _corrections(terms, texts, stager(spark, "search_corrections"))


def _cohort_search_vectors(spark, root, window, words: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """The stored searches of the interested non-buyers, and a vector for each distinct text."""
    stage = stager(spark, job)
    searches = marketplace.cohort_searches(spark, root, window).where(F.col("search").isNotNull())
    return searches, stage(emb.query_vectors(searches, words, LEARNED_DIM, stage=stage), "query_vectors")


def cohort_search_products(
    spark,
    root,
    window: AnalysisWindow = DEFAULT_WINDOW,
    country_id: int = DEFAULT_COUNTRY_ID,
    k: int = NEIGHBOURS,
    store: str | None = None,
) -> DataFrame:
    """Match the interested non-buyers' searches to the nearest catalogue products."""
    words, products, _ = _stored_products(spark, root, country_id, store or model_store(spark, root, country_id))
    _, queries = _cohort_search_vectors(spark, root, window, words, "cohort_search_products")
    return match_searches(queries, products.where(~is_zero("vector")), k)


def cohort_recommendations(
    spark,
    root,
    window: AnalysisWindow = DEFAULT_WINDOW,
    country_id: int = DEFAULT_COUNTRY_ID,
    k: int = NEIGHBOURS,
    store: str | None = None,
) -> DataFrame:
    """The k products nearest to what each interested non-buyer searched for, through the stored index.

    An account's direction is the mean of its searches' unit vectors. Equal searches of an account are
    counted first and weigh by their number, and means are added up before the shuffle.
    """
    words, products, folder = _stored_products(spark, root, country_id, store or model_store(spark, root, country_id))
    searches, queries = _cohort_search_vectors(spark, root, window, words, "cohort_recommendations")
    stage = stager(spark, "cohort_profiles")
    counts = stage(searches.groupBy("user_id", "search").agg(F.count("*").cast("double").alias("n")), "search_counts")
    profiles = emb.weighted_means(counts.join(nb.unit_vectors(queries), "search"), "user_id", "vector", "n")
    profiles = stage(profiles.where(~is_zero("vector")), "profiles")
    indexed = products.where(~is_zero("vector"))
    found = _stored_index(spark, indexed, folder, k).search(profiles.withColumnRenamed("user_id", "probe"), k)
    named = describe(found.withColumnRenamed("probe", "probe_id"), indexed)
    return named.withColumnRenamed("probe_id", "user_id")
