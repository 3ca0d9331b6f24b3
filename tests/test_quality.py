"""Approximate jobs stay within their error bounds; validation and sampling behave."""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import sf
from shopsight.operators import quality
from shopsight.operators.catalog import catalog_sample
from shopsight.plans import data_quality, marketplace, product_model
from shopsight.sources.schemas import SchemaMismatch
from shopsight.sources.tables import read_input

ROOT = sf("sf0.01")


def test_heavy_hitters_bounds(spark):
    searches = marketplace.unified_searches(spark, ROOT).where(F.col("search").isNotNull())
    exact = {r.search: r["count"] for r in searches.groupBy("search").count().collect()}
    n = sum(exact.values())
    got = {r.search: r.n_est for r in data_quality.top_search_terms_approx(spark, ROOT).collect()}
    for text, count in exact.items():
        if count >= 0.002 * n:
            assert text in got
    for text, est in got.items():
        assert exact[text] >= 0.001 * n
        assert abs(est - exact[text]) <= 0.0005 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    rows = [("hot",)] * 400 + [(f"t{i}",) for i in range(600)]
    df = spark.createDataFrame(rows, "search string").repartition(4)
    got = {r.search: r.n_est for r in quality.heavy_hitters(df, report_share=0.2).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 400) <= 1000 / 21


def test_cohort_counts_approx_within_five_percent(spark):
    exact = {(r.segment, r.product_interaction): r.n_users for r in marketplace.cohort_counts(spark, ROOT).collect()}
    approx = {(r.segment, r.product_interaction): r.n_users_approx for r in marketplace.cohort_counts_approx(spark, ROOT).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(1, 0.05 * n)


def test_latency_quantiles_within_rank_tolerance(spark):
    seq = marketplace.order_sequence(spark, ROOT).where("order_count > 1").toPandas()
    got = marketplace.purchase_latency_quantiles(spark, ROOT).collect()
    assert {r.business_type_id for r in got} == set(seq.business_type_id)
    for r in got:
        values = sorted(seq[seq.business_type_id == r.business_type_id].purchase_latency)
        n = len(values)
        assert r.n_orders == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            centre = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            window = values[max(0, int(centre - slack) - 1): int(centre + slack)]
            assert est in window


def test_catalog_sample_is_repeatable_and_without_replacement(spark):
    a = product_model.catalog_sample(spark, ROOT, n=5, seed=7).collect()
    b = product_model.catalog_sample(spark, ROOT, n=5, seed=7).collect()
    assert a == b and len(a) == 5
    stored = collections.Counter(map(tuple, product_model.catalog_scan(spark, ROOT).collect()))
    for row, k in collections.Counter(map(tuple, a)).items():
        assert k <= stored[row]
    everything = product_model.catalog_sample(spark, ROOT, n=100000, seed=1).collect()
    assert collections.Counter(map(tuple, everything)) == stored


def test_missing_or_retyped_column_fails_the_read(spark, tmp_path):
    users = read_input(spark, sf("sf0.001"), "users")
    users.drop("is_deleted").write.parquet(str(tmp_path / "users.parquet"))
    with pytest.raises(SchemaMismatch):
        read_input(spark, str(tmp_path), "users")
    other = tmp_path / "other"
    users.withColumn("user_id", F.col("user_id").cast("string")).write.parquet(str(other / "users.parquet"))
    with pytest.raises(SchemaMismatch):
        read_input(spark, str(other), "users")


def test_catalog_sample_does_not_depend_on_partitions(spark):
    scan = product_model.catalog_scan(spark, ROOT)
    rows = catalog_sample(scan, n=20, seed=3).collect()
    assert len(rows) == 20
    assert catalog_sample(scan.repartition(7, "category"), n=20, seed=3).collect() == rows
