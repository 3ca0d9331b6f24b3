"""Streaming jobs that keep window results current as input files arrive.

Each ``run_*`` function processes everything available under ``root``
(trigger ``availableNow``) and returns; called again on the same ``folder``
after new files land, it resumes from its checkpoint. Results live in keyed
stores (see :mod:`shopsight.streaming.store`) or in an append-only file log.

Late rows are never dropped. Streams are joined by way of stored rows (see
:mod:`shopsight.streaming.arrivals`), which grow with the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.config import DEFAULT_WINDOW, FUNNEL_FLAGS, ROLLUP_FLAGS, SESSION_KEY, AnalysisWindow
from shopsight.functions.codes import decode_platform, in_window
from shopsight.operators.funnel import ROLLUP_KEY, active_sessions
from shopsight.operators.orders import ORDER_FLAGS, history_flags, qualifying_order
from shopsight.operators.searches import SEARCH_LOG_COLUMNS, menu_searches_in_window, nested_search_users
from shopsight.operators.segments import SEGMENT_COLUMNS, attach_order_history
from shopsight.sources.storage import run_folder
from shopsight.sources.tables import read_input
from shopsight.streaming.arrivals import Arrivals, put_batch
from shopsight.streaming.sources import read_stream
from shopsight.streaming.store import KeyedStore

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()


def _schema(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


HEADER_SCHEMA = _schema(("visitor_id", _S), ("visit_id", _L), ("platform", _S), ("date", _D), ("country", _S))
ORDER_FLAG_SCHEMA = _schema(("user_id", _L), *((f, _I) for f in ORDER_FLAGS))
SEARCH_LOG_SCHEMA = _schema(
    ("date", _D), ("visitor_id", _S), ("visit_id", _L), ("platform", _S), ("user_id", _S), ("vertical", _S), ("search", _S)
)
SESSION_SEARCH_SCHEMA = _schema(
    ("date", _D), ("vertical", _S), ("visitor_id", _S), ("visit_id", _L), ("platform", _S), ("n", _L)
)
ROLLUP_FLAG_SCHEMA = _schema(("user_id", _S), ("country", _S), ("vertical", _S), *((f, _I) for f in FUNNEL_FLAGS))
VOLUME_SCHEMA = _schema(("date", _D), ("vertical", _S), ("n_searches", _L), ("n_sessions", _L))
ROLLUP_SCHEMA = _schema(("user_id", _S), ("country", _S), ("vertical", _S), *((f, _I) for f in ROLLUP_FLAGS))
SEGMENT_SCHEMA = _schema(*((f.name, f.dataType) for f in ROLLUP_SCHEMA), *((f, _I) for f in ORDER_FLAGS), ("segment", _S))
VISIT_SCHEMA = _schema(
    ("user_id", _S), ("country", _S), ("vertical", _S), ("visitor_id", _S), ("visit_id", _L), ("platform", _S), ("date", _D)
)
SEARCHED_SCHEMA = _schema(("user_id", _S), ("country", _S), ("vertical", _S), ("searched", _I))


COMPACT_AFTER = 16
LOG_BYTES_PER_BATCH = 1_000_000_000
#: Takes the changed rows of a store.
Refresh = Callable[[DataFrame], None]


def _put(store: KeyedStore, rows: DataFrame, schema: T.StructType, batch_id: int | None = None) -> str:
    """Upsert rows, and fold the store together once more than ``COMPACT_AFTER`` batches are live."""
    path = store.upsert(rows, batch_id)
    if store.pending_batches(rows.sparkSession) > COMPACT_AFTER:
        store.compact(rows.sparkSession, schema)
    return path


def _upsert_all(df: DataFrame, store: KeyedStore, checkpoint: str, mode: str = "update", after: Refresh | None = None) -> None:
    """Run a stream into a keyed store until input is exhausted.

    ``after`` gets the rows that each batch changed, to bring tables derived from them up to date. It runs
    before the batch counts as done, so a batch repeated after a failure repeats it too.
    """

    def put(batch: DataFrame, batch_id: int) -> None:
        path = _put(store, batch, df.schema, batch_id)
        if after:
            after(batch.sparkSession.read.schema(df.schema).parquet(path))

    query = df.writeStream.outputMode(mode).foreachBatch(put).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _for_each_batch(rows: DataFrame, put: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = rows.writeStream.foreachBatch(put).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _upsert_maxima(
    rows: DataFrame, maxima: list, schema: T.StructType, store: KeyedStore, checkpoint: str, after: Refresh | None = None
) -> None:
    """Keep the greatest values per key of a stream in a keyed store; ``after`` as in :func:`_upsert_all`.

    What is stored is the only state. A repeated batch changes no maximum.
    """
    values = [c for c in schema.fieldNames() if c not in store.keys]

    def put(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.groupBy(*store.keys).agg(*maxima)
        if store.pending_batches(spark):
            known = _with_keys_of(store.read(spark, schema), new, store.keys)
            new = new.unionByName(known).groupBy(*store.keys).agg(*(F.max(c).alias(c) for c in values))
        path = _put(store, new, schema, batch_id)
        if after:
            after(spark.read.schema(schema).parquet(path))

    _for_each_batch(rows, put, checkpoint)


# ---------------------------------------------------------------- headers and orders


def run_session_headers(spark: SparkSession, root: str, folder: str, window: AnalysisWindow = DEFAULT_WINDOW):
    """One header per session: greatest country per decoded session key."""
    store = KeyedStore(f"{folder}/session_headers", list(SESSION_KEY))
    headers = (
        read_stream(spark, root, "sessions")
        .where(in_window("date", window.start, window.end))
        .select("visitor_id", "visit_id", decode_platform("export_id").alias("platform"), "date", "country")
        .groupBy(*SESSION_KEY)
        .agg(F.max("country").alias("country"))
    )
    _upsert_all(headers, store, f"{folder}/_checkpoints/session_headers")
    return store.read(spark, HEADER_SCHEMA)


def run_order_flags(
    spark: SparkSession, root: str, folder: str, window: AnalysisWindow = DEFAULT_WINDOW, after: Refresh | None = None
):
    """Four order-history flags per account; maxima, so repeated deliveries count once."""
    store = KeyedStore(f"{folder}/order_flags", ["user_id"])
    orders = read_stream(spark, root, "customer_orders").where(qualifying_order(window))
    _upsert_maxima(orders, history_flags(window), ORDER_FLAG_SCHEMA, store, f"{folder}/_checkpoints/order_flags", after)
    return store.read(spark, ORDER_FLAG_SCHEMA)


# ---------------------------------------------------------------- search log


def run_unified_searches(spark: SparkSession, root: str, folder: str, window: AnalysisWindow = DEFAULT_WINDOW):
    """Append every window search to a file log, exactly once per input row.

    Menu searches join the snapshot table as a static side. Home-screen searches and session headers are
    joined as they arrive, so a search may arrive before or after its header.
    """
    snapshots = read_input(spark, root, "partner_snapshots")
    shop_days = snapshots.where(in_window("date", window.start, window.end)).select(
        "shop_id", "date", F.lower("business_name").alias("vertical")
    )
    log = f"{folder}/search_log"
    arrivals = Arrivals(f"{folder}/search_arrivals", SEARCH_LOG_SCHEMA)

    def side(rows: DataFrame, name: str) -> DataFrame:
        columns = (F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SEARCH_LOG_SCHEMA)
        return rows.select(F.lit(name).alias("side"), *columns)

    def put(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals.put(batch, batch_id)
        nested = arrivals.pairs(
            spark, "nested", "session", batch_id, lambda searches, headers: nested_search_users(searches.drop("user_id"), headers, window)
        )
        rows = arrivals.new(spark, "menu", batch_id).unionByName(nested.select(*SEARCH_LOG_COLUMNS))
        put_batch(rows, log, batch_id)

    menu = menu_searches_in_window(read_stream(spark, root, "menu_searches"), window).join(shop_days, ["shop_id", "date"], "left")
    nested = read_stream(spark, root, "nested_searches").where(F.col("search").isNotNull() & in_window("date", window.start, window.end))
    sessions = read_stream(spark, root, "sessions").where(in_window("date", window.start, window.end)).select(*SESSION_KEY, "user_id")
    rows = side(menu, "menu").unionByName(side(nested, "nested")).unionByName(side(sessions, "session"))
    _for_each_batch(rows, put, f"{folder}/_checkpoints/search_arrivals")
    return spark.read.schema(SEARCH_LOG_SCHEMA).option("recursiveFileLookup", True).parquet(log)


def _search_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The log in micro-batches of bounded size. Each costs a pass over all state, so many small files share one."""
    reader = spark.readStream.schema(SEARCH_LOG_SCHEMA).option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", LOG_BYTES_PER_BATCH).parquet(f"{folder}/search_log")


def run_daily_search_volume(spark: SparkSession, root: str, folder: str, window: AnalysisWindow = DEFAULT_WINDOW):
    """Searches and searching sessions per day and vertical, from the search log.

    The state store keeps one running count per (day, vertical, session), so distinct sessions stay
    exact with late rows. The days and verticals that a batch changes are summed up again and stored.
    """
    run_unified_searches(spark, root, folder, window)
    keys = ["date", "vertical", "visitor_id", "visit_id", "platform"]
    sessions = KeyedStore(f"{folder}/session_searches", keys)
    volume = KeyedStore(f"{folder}/daily_search_volume", ["date", "vertical"])

    def refresh(changed: DataFrame) -> None:
        touched = _with_keys_of(sessions.read(changed.sparkSession, SESSION_SEARCH_SCHEMA), changed, ("date", "vertical"))
        counts = touched.groupBy("date", "vertical").agg(F.sum("n").alias("n_searches"), F.count("*").alias("n_sessions"))
        _put(volume, counts, VOLUME_SCHEMA)

    per_session = _search_log_stream(spark, folder).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    _upsert_all(per_session, sessions, f"{folder}/_checkpoints/session_searches", after=refresh)
    return volume.read(spark, VOLUME_SCHEMA)


# ---------------------------------------------------------------- funnel rollup and segments


def _with_keys_of(rows: DataFrame, changed: DataFrame, keys) -> DataFrame:
    """The rows whose keys, nulls included, occur among the changed ones."""
    wanted = changed.select(*(F.col(c).alias(f"_{c}") for c in keys)).distinct()
    return rows.join(wanted, [rows[c].eqNullSafe(wanted[f"_{c}"]) for c in keys], "left_semi")


def run_funnel_rollup(
    spark: SparkSession, root: str, folder: str, window: AnalysisWindow = DEFAULT_WINDOW, after: Refresh | None = None
):
    """Per-account funnel flags and search flag, both only ever rising.

    Flags are maxima over the active funnel rows. The search flag comes from a
    join of active funnel rows with the search log on session and vertical, in
    which either side may arrive first. Whichever changes, the rows concerned are
    put together again and stored as the rollup.
    """
    run_unified_searches(spark, root, folder, window)
    flags_store = KeyedStore(f"{folder}/rollup_flags", list(ROLLUP_KEY))
    searched_store = KeyedStore(f"{folder}/rollup_searched", list(ROLLUP_KEY))
    rollup = KeyedStore(f"{folder}/funnel_rollup", list(ROLLUP_KEY))

    def refresh(changed: DataFrame) -> None:
        spark = changed.sparkSession
        flags = _with_keys_of(flags_store.read(spark, ROLLUP_FLAG_SCHEMA), changed, ROLLUP_KEY)
        searched = _with_keys_of(searched_store.read(spark, SEARCHED_SCHEMA), changed, ROLLUP_KEY)
        joined = flags.join(searched, [flags[c].eqNullSafe(searched[c]) for c in ROLLUP_KEY], "left")
        columns = (F.coalesce(searched[f], F.lit(0)).alias(f) if f == "searched" else flags[f] for f in ROLLUP_FLAGS)
        path = _put(rollup, joined.select(*(flags[c] for c in ROLLUP_KEY), *columns), ROLLUP_SCHEMA)
        if after:
            after(spark.read.schema(ROLLUP_SCHEMA).parquet(path))

    active = active_sessions(read_stream(spark, root, "funnel"), window)
    maxima = [F.max(f).alias(f) for f in FUNNEL_FLAGS]
    _upsert_maxima(active, maxima, ROLLUP_FLAG_SCHEMA, flags_store, f"{folder}/_checkpoints/rollup_flags", refresh)

    arrivals = Arrivals(f"{folder}/visit_arrivals", VISIT_SCHEMA)

    def searched_in(visits: DataFrame, marks: DataFrame) -> DataFrame:
        return visits.join(marks.select(*SESSION_KEY, "vertical").distinct(), [*SESSION_KEY, "vertical"], "left_semi").select(*ROLLUP_KEY)

    def put(batch: DataFrame, batch_id: int) -> None:
        arrivals.put(batch, batch_id)
        found = arrivals.pairs(batch.sparkSession, "visit", "search", batch_id, searched_in).distinct()
        path = _put(searched_store, found.withColumn("searched", F.lit(1)), SEARCHED_SCHEMA, batch_id)
        refresh(batch.sparkSession.read.schema(SEARCHED_SCHEMA).parquet(path))

    visits = active_sessions(read_stream(spark, root, "funnel"), window).select(F.lit("visit").alias("side"), *ROLLUP_KEY, *SESSION_KEY)
    none = (F.lit(None).cast("string").alias(c) for c in ("user_id", "country"))
    marks = _search_log_stream(spark, folder).select(F.lit("search").alias("side"), *none, "vertical", *SESSION_KEY)
    _for_each_batch(visits.unionByName(marks), put, f"{folder}/_checkpoints/visit_arrivals")
    return rollup.read(spark, ROLLUP_SCHEMA)


def run_user_segments(spark: SparkSession, root: str, folder: str, window: AnalysisWindow = DEFAULT_WINDOW):
    """Segment table kept current from the funnel, search and order streams.

    Whenever rollup rows or order flags change, all rows of the accounts concerned are put together again and
    merged into the stored table by key. It therefore holds no stale segment after any batch.
    """
    segments = KeyedStore(f"{folder}/user_segments", list(ROLLUP_KEY))
    rollup = KeyedStore(f"{folder}/funnel_rollup", list(ROLLUP_KEY))
    orders = KeyedStore(f"{folder}/order_flags", ["user_id"])

    def refresh(changed: DataFrame) -> None:
        spark = changed.sparkSession
        accounts = changed.select(F.col("user_id").cast("string").alias("user_id"))
        rows = _with_keys_of(rollup.read(spark, ROLLUP_SCHEMA), accounts, ("user_id",))
        history = orders.read(spark, ORDER_FLAG_SCHEMA)
        _put(segments, attach_order_history(rows, history).select(*SEGMENT_COLUMNS), SEGMENT_SCHEMA)

    run_funnel_rollup(spark, root, folder, window, after=refresh)
    run_order_flags(spark, root, folder, window, after=refresh)
    return segments.read(spark, SEGMENT_SCHEMA)


# ---------------------------------------------------------------- registered entry points


def stream_session_headers(spark: SparkSession, root: str) -> DataFrame:
    return run_session_headers(spark, root, run_folder(spark, "stream_session_headers"))


def stream_order_flags(spark: SparkSession, root: str) -> DataFrame:
    return run_order_flags(spark, root, run_folder(spark, "stream_order_flags"))


def stream_unified_searches(spark: SparkSession, root: str) -> DataFrame:
    return run_unified_searches(spark, root, run_folder(spark, "stream_unified_searches"))


def stream_daily_search_volume(spark: SparkSession, root: str) -> DataFrame:
    return run_daily_search_volume(spark, root, run_folder(spark, "stream_daily_search_volume"))


def stream_funnel_rollup(spark: SparkSession, root: str) -> DataFrame:
    return run_funnel_rollup(spark, root, run_folder(spark, "stream_funnel_rollup"))


def stream_user_segments(spark: SparkSession, root: str) -> DataFrame:
    return run_user_segments(spark, root, run_folder(spark, "stream_user_segments"))
