"""The report by day against plain counts, whatever the deliveries."""

from collections import defaultdict

import pytest

from helpers import sf
from shopsight.sources.tables import read_input
from shopsight.streaming import conversion

FLAGS = ["product_clicked_dummy", "add_to_cart_dummy", "checkout_loaded_dummy", "transaction_dummy"]


def counted(funnel):
    groups = defaultdict(lambda: defaultdict(set))
    for r in funnel.collect():
        session = (r.visitor_id, r.visit_id, r.platform, r.date)
        groups[r.date, r.country, r.vertical][session].update(c for c in FLAGS if (r[c] or 0) > 0)
    return {
        (*group, len(s), *(n := [sum(c in steps for steps in s.values()) for c in FLAGS]), n[-1] / len(s)) for group, s in groups.items()
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_equals_plain_counts(spark, scale):
    assert {tuple(r) for r in conversion.daily_conversion(spark, sf(scale)).collect()} == counted(read_input(spark, sf(scale), "funnel"))


def test_late_and_repeated_deliveries_replace_only_their_days(spark, scratch):
    funnel = read_input(spark, sf("sf0.001"), "funnel")
    report = conversion._tables(scratch)[1]
    early, late = funnel.where("date < '2022-10-10' AND visit_id % 2 = 0"), funnel.where("date < '2022-09-05' AND visit_id % 2 = 1")
    conversion.merge_delivery(early, scratch)
    before = report.days(spark)
    conversion.merge_delivery(late, scratch)
    conversion.merge_delivery(late, scratch)
    after = report.days(spark)
    changed = {day for day in after if after[day] != before.get(day)}
    assert changed == {r.date for r in late.select("date").distinct().collect()} and len(changed) < len(before)
    conversion.merge_delivery(funnel.where("date >= '2022-10-10' OR (visit_id % 2 = 1 AND date >= '2022-09-05')"), scratch)
    assert {tuple(r) for r in report.read(spark).collect()} == counted(funnel)


def test_reading_some_days_opens_only_these(spark, scratch):
    conversion.merge_delivery(read_input(spark, sf("sf0.001"), "funnel"), scratch)
    report = conversion._tables(scratch)[1]
    day = min(report.days(spark))
    assert {f"date={day}" in path for path in report.read(spark, [day]).inputFiles()} == {True}
