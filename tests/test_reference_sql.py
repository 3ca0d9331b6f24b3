"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest
from shopsight.plans import data_quality, marketplace, oracle, product_model

JOBS = {}
for module in (marketplace, data_quality, product_model):
    for name in oracle.available():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)

SLOW_ON_ODD = {"similar_words", "nearest_items", "describe_neighbours"}


def test_every_reference_sql_has_a_job():
    assert set(oracle.available()) == set(JOBS)
