"""Joins stay exact when one key holds a third of the rows."""

from __future__ import annotations

from staffscope.operators.joins import hot_keys, skew_safe_join
from tests.compare import assert_same_rows


def _big(spark):
    rows = [(0 if i % 3 == 0 else i % 97, i) for i in range(3000)]     # key 0: a third
    rows += [(None, 10_000 + i) for i in range(40)]
    return spark.createDataFrame(rows, "k long, v long")


def test_hot_keys_are_the_heavy_ones(spark):
    assert sorted(r.k for r in hot_keys(_big(spark), "k", 0.05).collect()) == [0]


def test_semi_join_matches_plain_join_null_safe(spark):
    big = _big(spark)
    lookup = spark.createDataFrame([(0,), (5,), (None,)], "k long")
    got = skew_safe_join(big, lookup, "k", "left_semi", null_safe=True).collect()
    want = big.join(lookup, big["k"].eqNullSafe(lookup["k"]), "left_semi").collect()
    assert_same_rows(got, [tuple(r) for r in want])
    keys = [0 if i % 3 == 0 else i % 97 for i in range(3000)]
    assert len(got) == sum(1 for k in keys if k in (0, 5)) + 40


def test_inner_join_attaches_lookup_columns(spark):
    big = _big(spark)
    lookup = spark.createDataFrame([(k, f"name{k}") for k in range(0, 97, 2)], "k long, name string")
    got = skew_safe_join(big, lookup, "k", "inner").collect()
    want = big.join(lookup, "k", "inner").select("k", "v", "name").collect()
    assert_same_rows(got, [tuple(r) for r in want])


def test_hot_rows_never_shuffle_to_one_task(spark):
    big = _big(spark)
    lookup = spark.createDataFrame([(0,)], "k long")
    plan = skew_safe_join(big, lookup, "k", "left_semi")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan
