"""Jobs on demand, outcomes and cohorts against plain loops over the rows that they start from."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import sf
from shopsight.config import GROCERY_LINES, ROLLUP_FLAGS, AnalysisWindow
from shopsight.functions.text import clean_text
from shopsight.operators import demand, segments
from shopsight.plans import marketplace, product_model
from shopsight.sources.storage import data_store, read_stored
from shopsight.sources.tables import read_input

SCALES = ["sf0.001", "odd"]


def distinct_rows(df):
    """All rows, of which none may repeat another."""
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_gaps(spark, scale):
    root = sf(scale)
    names = {frozenset(r.text.split()) for r in product_model.catalog_corpus(spark, root).collect()}
    known = set().union(*names)
    expected = set()
    for r in marketplace.cohort_search_terms(spark, root).where(F.col("vertical").isin(*GROCERY_LINES)).collect():
        words = set(r.term.split())
        if not any(words <= name for name in names):
            expected.add((*r, tuple(sorted(words - known))))
    assert distinct_rows(marketplace.catalog_gaps(spark, root)) == expected
    assert expected


def test_a_term_needs_all_its_words_in_one_text(spark):
    texts = spark.createDataFrame([("pan de leche",), ("leche entera",), ("pan de leche",), ("",)], "text string")
    terms = ["leche", "leche pan", "pan entera", "entera  entera", "pan ñu leche azul", "zz", "de pan leche entera"]
    found = demand.unanswered(spark.createDataFrame([(i, t) for i, t in enumerate(terms)], "id int, term string"), texts)
    assert {(r.id, tuple(r.unknown_words)) for r in found.collect()} == {(2, ()), (4, ("azul", "ñu")), (5, ("zz",)), (6, ())}
    for plan in (found._jdf.queryExecution().executedPlan().toString(),):
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("scale", SCALES)
def test_search_outcomes(spark, scale):
    root = sf(scale)
    key = ["visitor_id", "visit_id", "platform", "date", "vertical"]
    steps = ["product_clicked_dummy", "add_to_cart_dummy", "transaction_dummy"]
    reached = defaultdict(set)
    for r in read_input(spark, root, "funnel").collect():
        reached[tuple(r[c] for c in key)].update(i for i, c in enumerate(steps) if (r[c] or 0) > 0)
    sessions = defaultdict(set)
    for r in marketplace.unified_searches(spark, root).where("search IS NOT NULL").withColumn("term", clean_text("search")).collect():
        if r.term:
            sessions[r.vertical, r.term].add(tuple(r[c] for c in key))
    expected = {(*group, len(s), *(sum(i in reached[x] for x in s if x[-1] is not None) for i in range(3))) for group, s in sessions.items()}
    assert distinct_rows(marketplace.search_outcomes(spark, root)) == expected


def test_repeated_funnel_rows_and_searches_change_no_outcome(spark):
    root = sf("sf0.001")
    searches, funnel = marketplace.unified_searches(spark, root), read_input(spark, root, "funnel")
    once = distinct_rows(demand.search_outcomes(searches, funnel))
    assert distinct_rows(demand.search_outcomes(searches.union(searches), funnel.union(funnel).union(funnel))) == once


@pytest.mark.parametrize("scale", SCALES)
def test_segment_history_equals_one_run_per_month(spark, scale):
    root = sf(scale)
    found = distinct_rows(marketplace.segment_history(spark, root))
    assert len({(user, month) for user, month, _ in found}) == len(found)
    by_month = defaultdict(dict)
    for user, month, segment in found:
        by_month[month.isoformat()][user] = segment
    september, october = by_month["2022-09-01"], by_month["2022-10-01"]
    window = AnalysisWindow.of("2022-09-01", "2022-09-30")
    assert september == {r.user_id: r.segment for r in marketplace.user_segments(spark, root, window).collect()}
    pairs = Counter((september.get(u), october.get(u)) for u in september.keys() | october.keys())
    assert {(a, b, n) for (a, b), n in pairs.items()} == distinct_rows(marketplace.segment_transitions(spark, root))


def test_segment_history_reads_each_table_once(spark):
    plan = marketplace.segment_history(spark, sf("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


@pytest.mark.parametrize("scale", SCALES)
def test_funnel_dropoff(spark, scale):
    root = sf(scale)
    rows = marketplace.user_segments(spark, root)
    cohort = {r.user_id for r in segments.cohort_users(rows).collect()}
    last = defaultdict(int)
    for r in rows.collect():
        if r.user_id in cohort:
            last[r.vertical, r.user_id] = max(last[r.vertical, r.user_id], *(i for i, c in enumerate(ROLLUP_FLAGS, 1) if (r[c] or 0) > 0))
    stops, users = Counter((v, n) for (v, _), n in last.items()), Counter(v for v, _ in last)
    expected = {(v, i, c.removesuffix("_dummy"), stops[v, i], stops[v, i] / users[v]) for v in users for i, c in enumerate(ROLLUP_FLAGS, 1)}
    assert distinct_rows(marketplace.cohort_funnel_dropoff(spark, root)) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_cohort_study(spark, scale):
    root = sf(scale)
    found = distinct_rows(marketplace.cohort_study(spark, root))
    searches = Counter(r.user_id for r in marketplace.unified_searches(spark, root).collect())
    accounts = defaultdict(set)
    for r in marketplace.non_buyers(spark, root).collect():
        accounts[r.segment, r.product_interaction].add(r.user_id)
    assert found == {(*group, len(users), sum(searches[u] for u in users)) for group, users in accounts.items()}
    store = data_store(spark, root)
    extract = read_stored(spark, store, "cohort_searches")
    assert sum(n for _, interested, _, n in found if interested) == extract.count()
    assert sorted(map(str, extract.collect())) == sorted(map(str, marketplace.cohort_searches(spark, root).collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_demand_by_category(spark, scale):
    root = sf(scale)
    rows = marketplace.cohort_searches(spark, root).where(F.col("vertical").isin(*GROCERY_LINES) & F.col("search").isNotNull())
    searches = [(r.user_id, frozenset(r.term.split())) for r in rows.withColumn("term", clean_text("search")).collect() if r.term]
    products = product_model.catalog_prepare(spark, root).withColumn("text", clean_text("product_name")).collect()
    names = {(frozenset(r.text.split()), r.category) for r in products}
    paths = defaultdict(set)
    for words in {words for _, words in searches}:
        for name, category in names:
            if words <= name:
                levels = category.split(" > ")
                paths[words].update(" > ".join(levels[:n]) for n in range(1, len(levels) + 1))
    counts, users = Counter(), defaultdict(set)
    for user, words in searches:
        for path in paths[words]:
            counts[path] += 1
            users[path].add(user)
    expected = {(path, len(path.split(" > ")), n, len(users[path])) for path, n in counts.items()}
    assert distinct_rows(marketplace.demand_by_category(spark, root)) == expected
    assert expected


@pytest.mark.parametrize("scale", SCALES)
def test_transaction_check(spark, scale):
    root = sf(scale)
    window = AnalysisWindow()
    tracked, ordered = set(), set()
    for r in read_input(spark, root, "funnel").collect():
        if window.start <= r.date <= window.end and (r.transaction_dummy or 0) > 0 and r.user_id not in (None, "0", "NOT_SET", "not_yet"):
            tracked.add((r.date, r.vertical, r.user_id))
    for r in read_input(spark, root, "customer_orders").collect():
        day = r.ordered_at.date()
        if window.start <= day <= window.end and r.business_type_id not in (None, 0, 9, 10, 11, 13):
            counters = {c.removeprefix("nro_order_confirmed_"): n for c, n in r.asDict().items() if c.startswith("nro_")}
            ordered.update((day, line, str(r.user_id)) for line, n in counters.items() if (n or 0) > 0)
    kinds = [Counter(x[:2] for x in some) for some in (tracked & ordered, tracked - ordered, ordered - tracked)]
    expected = {(*group, *(kind[group] for kind in kinds)) for group in {x[:2] for x in tracked | ordered}}
    assert distinct_rows(marketplace.transaction_check(spark, root)) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_first_order_journeys(spark, scale):
    root = sf(scale)
    grocery = [f"nro_order_confirmed_{line}" for line in GROCERY_LINES]
    first = {}
    for r in marketplace.window_orders(spark, root).collect():
        if any((r[c] or 0) > 0 for c in grocery):
            order = (r.ordered_at, r.order_id, r.business_type_id)
            first[r.user_id] = min(first.get(r.user_id, order), order)
    new = {r.user_id for r in marketplace.order_history(spark, root).collect() if r.has_qc == 1 and r.had_qc == 0}
    sessions, searches = defaultdict(set), defaultdict(list)
    for r in marketplace.active_sessions(spark, root).collect():
        sessions[r.user_id].add((r.date, r.visitor_id, r.visit_id, r.platform))
    for r in marketplace.unified_searches(spark, root).withColumn("term", clean_text("search")).collect():
        searches[r.user_id].append((r.date, r.term))
    expected = set()
    for user in new:
        at, order_id, kind = first[user]
        visits = [s for s in sessions[str(user)] if s[0] <= at.date()]
        terms = [term for day, term in searches[str(user)] if day <= at.date()]
        day = min((s[0] for s in visits), default=None)
        expected.add((user, order_id, at, kind, day, len(visits), len(terms), tuple(sorted({t for t in terms if t}))))
    assert distinct_rows(marketplace.first_order_journeys(spark, root)) == expected
    assert expected


def test_a_busy_account_is_split_over_tasks(spark, scratch, monkeypatch):
    """One made-up account of the cohort makes nearly all searches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    root = sf("sf0.001")
    stored = marketplace.stored_segments(spark, root)
    user = segments.interested_rows(stored).agg(F.min("user_id")).first()[0]
    log = marketplace.unified_searches(spark, root)
    busy = spark.range(60_000).selectExpr(f"'{user}' AS user_id", "uuid() AS search", "concat('v', id) AS visitor_id", "id AS visit_id")
    path = f"{scratch}/log"
    log.unionByName(busy, allowMissingColumns=True).write.parquet(path)
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df = marketplace.cohort_searches_from(spark, root, stored, searches=spark.read.parquet(path))
        n = df.where(F.col("user_id") == user).count()
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
        assert n == 60_000 + log.where(F.col("user_id") == user).count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
