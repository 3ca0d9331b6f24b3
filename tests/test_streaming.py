"""Streaming jobs equal their batch results, across restarts and replays."""

import collections
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from helpers import TABLES, sf
from shopsight.plans import data_quality, marketplace
from shopsight.plans.order_upsert import OrderFlagStore, order_flags_upsert
from shopsight.sources.tables import read_input
from shopsight.streaming import jobs
from shopsight.streaming.arrivals import put_batch

STREAMED = ("sessions", "funnel", "nested_searches", "menu_searches", "customer_orders")


def _split(src: str, dst: str, parts: int, upto: int) -> None:
    """Write each streamed table as ``parts`` files in row order, only the first ``upto``."""
    for name in TABLES:
        table = pq.read_table(f"{src}/{name}.parquet")
        target = f"{dst}/{name}.parquet"
        if name not in STREAMED:
            if not os.path.exists(target):
                shutil.copyfile(f"{src}/{name}.parquet", target)
            continue
        os.makedirs(target, exist_ok=True)
        step = -(-table.num_rows // parts)
        for i in range(upto):
            path = f"{target}/part-{i:03d}.parquet"
            if not os.path.exists(path):
                pq.write_table(table.slice(i * step, step), path)
                time.sleep(0.05)


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


CASES = [
    (jobs.run_session_headers, marketplace.session_headers),
    (jobs.run_order_flags, marketplace.order_history),
    (jobs.run_unified_searches, marketplace.unified_searches),
    (jobs.run_daily_search_volume, data_quality.daily_search_volume),
    (jobs.run_funnel_rollup, marketplace.funnel_rollup),
    (jobs.run_user_segments, marketplace.user_segments),
]


@pytest.mark.parametrize("run,batch", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_resumes_and_matches_batch(spark, tmp_path, run, batch):
    root, folder = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(root)
    _split(sf("sf0.001"), root, parts=3, upto=2)
    run(spark, root, folder)
    _split(sf("sf0.001"), root, parts=3, upto=3)
    first = _bag(run(spark, root, folder))
    again = _bag(run(spark, root, folder))
    expected = _bag(batch(spark, root))
    assert first == expected
    assert again == expected


def test_an_order_rewrites_only_the_segments_of_its_account(spark, tmp_path):
    root, folder = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(root)
    _split(sf("sf0.001"), root, parts=1, upto=1)
    before = {tuple(r)[:3]: r for r in jobs.run_user_segments(spark, root, folder).collect()}
    buyer = min(r.user_id for r in before.values() if r.has_qc == 0 and r.user_id[0] != "0")
    made_up = read_input(spark, root, "customer_orders").where("business_type_id = 2 AND nro_order_confirmed_market > 0").limit(1)
    made_up = made_up.selectExpr(*(f"{buyer}L AS user_id" if c == "user_id" else "DATE'2022-09-20' AS date" if c == "date" else c for c in made_up.columns))
    pq.write_table(made_up.toArrow(), f"{root}/customer_orders.parquet/part-900.parquet")
    store = jobs.KeyedStore(f"{folder}/user_segments", list(jobs.ROLLUP_KEY))
    after = {tuple(r)[:3]: r for r in jobs.run_user_segments(spark, root, folder).collect()}
    assert {key for key in after if after[key] != before[key]} == {key for key in before if key[0] == buyer}
    newest = [path for path in store._live_paths(spark) if "batch=" in path][-1]
    assert {r.user_id for r in spark.read.parquet(newest).collect()} == {buyer}
    assert _bag(store.read(spark, jobs.SEGMENT_SCHEMA)) == _bag(marketplace.user_segments(spark, root))


def test_order_flags_take_late_orders_and_ignore_replays(spark, tmp_path):
    orders = read_input(spark, sf("sf0.001"), "customer_orders")
    store = OrderFlagStore(str(tmp_path / "flags"))
    first = orders.where("order_id % 2 = 1 AND date < '2022-09-10'")
    store.catch_up(first)
    assert store.catch_up(first) == []
    late = orders.where("date < '2022-09-10'")  # now with the even orders of the same days
    assert len(store.catch_up(late)) > 0
    store.merge(late)
    assert min(store.catch_up(orders)).isoformat() == "2022-09-10"
    rows = store.read(spark)
    assert rows.count() == rows.select("user_id").distinct().count()
    assert _bag(rows) == _bag(marketplace.order_history(spark, sf("sf0.001")))


def test_merging_all_days_equals_the_order_history(spark):
    assert _bag(order_flags_upsert(spark, sf("sf0.001"))) == _bag(marketplace.order_history(spark, sf("sf0.001")))


def test_keyed_store_snapshot_and_replays(spark, tmp_path):
    from pyspark.sql import types as T

    from shopsight.streaming.store import KeyedStore

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])
    store = KeyedStore(str(tmp_path / "s"), ["k"])
    store.upsert(spark.createDataFrame([("a", 1), ("b", 1), (None, 5)], schema), 0)
    store.upsert(spark.createDataFrame([("a", 2)], schema), 1)
    store.compact(spark, schema)
    store.upsert(spark.createDataFrame([("b", 3)], schema), 2)
    store.upsert(spark.createDataFrame([("b", 3)], schema), 2)
    assert sorted(map(tuple, store.read(spark, schema).collect()), key=str) == [("a", 2), ("b", 3), (None, 5)]
    assert store.pending_batches(spark) == 3


def test_many_small_files_of_the_search_log_share_a_batch(spark, scratch):
    row = spark.createDataFrame([(None, "v", 1, "iOS", "u", "market", "pan")], jobs.SEARCH_LOG_SCHEMA)
    for _ in range(20):
        row.write.mode("append").parquet(f"{scratch}/search_log")
    batches = []
    query = (
        jobs._search_log_stream(spark, scratch)
        .writeStream.foreachBatch(lambda rows, _: batches.append(rows.count()))
        .option("checkpointLocation", f"{scratch}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert batches == [20]


def test_segments_keep_no_rows_in_a_state_store(spark, tmp_path):
    folder = str(tmp_path / "out")
    jobs.run_user_segments(spark, sf("sf0.001"), folder)
    checkpoints = os.listdir(f"{folder}/_checkpoints")
    assert checkpoints
    assert not [c for c in checkpoints if os.path.exists(f"{folder}/_checkpoints/{c}/state")]


def test_a_repeated_batch_is_stored_once(spark, scratch):
    for _ in range(2):
        put_batch(spark.range(5), f"{scratch}/log", 0)
    put_batch(spark.range(3), f"{scratch}/log", 1)
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/log").count() == 8
