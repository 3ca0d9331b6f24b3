"""Stored tables: whole replacement, exports and round trips."""

import collections

from helpers import sf
from shopsight.plans import marketplace, product_model
from shopsight.sources.storage import (
    VersionedTable,
    export_corpus,
    load_word_vectors,
    read_corpus,
    read_stored,
    replace_table,
    save_word_vectors,
)


def test_replace_table_keeps_one_copy_and_no_stale_rows(spark, tmp_path):
    store = str(tmp_path)
    segments = marketplace.user_segments(spark, sf("sf0.001"))
    replace_table(segments.limit(3), store, "user_segments")
    replace_table(segments, store, "user_segments")
    replace_table(segments, store, "user_segments")
    back = read_stored(spark, store, "user_segments")
    assert back.schema.simpleString() == segments.schema.simpleString()
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(map(tuple, segments.collect()))


def test_unfinished_write_leaves_previous_version(spark, tmp_path):
    table = VersionedTable(str(tmp_path), "t")
    table.write(spark.createDataFrame([(1,)], "x int"))
    spark.createDataFrame([(2,)], "x int").write.parquet(table.data_path("9999999999999-uncommitted"))
    assert [r.x for r in table.read(spark).collect()] == [1]


def test_corpus_export_has_header_and_keeps_empty_texts(spark, tmp_path):
    texts = spark.createDataFrame([("pan lactal",), ("",), ("leche",)], "text string")
    path = export_corpus(texts, str(tmp_path))
    raw = spark.read.text(path).collect()
    assert raw[0].value == "text" or "text" in [r.value for r in raw]
    back = sorted(r.text for r in read_corpus(spark, str(tmp_path)).collect())
    assert back == sorted(["pan lactal", "", "leche"])


def test_word_vectors_round_trip_bit_identical(spark, tmp_path):
    vectors = product_model.stand_in_word_vectors(spark, sf("sf0.001"))
    path = save_word_vectors(vectors, str(tmp_path / "wv"))
    back = load_word_vectors(spark, path)
    assert back.schema.simpleString() == vectors.schema.simpleString()
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, vectors.collect()))


def test_exported_corpus_keeps_carriage_returns(spark, tmp_path):
    texts = ["pan\rlactal", "", "a b"]
    export_corpus(spark.createDataFrame([(t,) for t in texts], "text string"), str(tmp_path))
    assert sorted(r.text for r in read_corpus(spark, str(tmp_path)).collect()) == sorted(texts)
