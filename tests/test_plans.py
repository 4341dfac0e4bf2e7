"""Physical plans keep the properties the operators rely on at scale."""

from __future__ import annotations

import os
import re

import pytest
from helpers import legs_df
from pyspark.sql import functions as F

from wayfare import jobs
from wayfare.operators import companions, itineraries
from wayfare.operators.sequences import top_k_per_group


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_report_reads_only_its_columns_and_combines_map_side(spark, tables_root):
    plan = _plan(jobs.flights_per_month(spark, os.path.join(tables_root, "sf0.001")))
    assert "ReadSchema: struct<flight_id:bigint,flight_date:string>" in plan
    assert "partial_count" in plan or "HashAggregate" in plan


def test_top_flyers_use_a_top_n_not_a_global_sort(spark, tables_root):
    plan = _plan(jobs.most_frequent_flyers(spark, os.path.join(tables_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    df = spark.range(10_000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    plan = _plan(top_k_per_group(df, ["g"], [F.desc("v")], 3))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        "above_threshold",
        "companion_counts",
        "flights_together",
        "flights_together_by_year",
        "flights_together_distinct",
        "pair_date_spans",
        "top_companions",
    ],
)
def test_pairs_are_added_up_where_their_lists_arrive(spark, tables_root, job):
    plan = _plan(getattr(jobs, job)(spark, os.path.join(tables_root, "sf0.001")))
    assert re.search(r"Exchange hashpartitioning\(owner_id#\d+L, \d+\), REPARTITION", plan)
    assert not re.search(r"Exchange hashpartitioning\([^)]*other_id#", plan)


@pytest.mark.parametrize(
    "job",
    [
        "flights_together",
        "companion_counts",
        "flights_together_by_year",
        "flights_together_distinct",
        "pair_date_spans",
        "top_companions",
        "flights_together_between",
    ],
)
def test_pairs_only_arise_behind_the_shuffle(spark, tables_root, job):
    """A passenger travels once for each block of passengers, not with a list of companions."""
    plan = _plan(getattr(jobs, job)(spark, os.path.join(tables_root, "sf0.001")))
    behind = re.split(r"Exchange hashpartitioning\(owner_id#\d+L, \d+\), REPARTITION", plan)[0]
    assert "MapInArrow" in behind and "posexplode" not in plan


def test_travel_groups_are_linked_by_pairs_added_up_behind_the_shuffle(spark):
    plan = _plan(companions.companion_edges(legs_df(spark, [(1, 1, "uk", "fr", "2023-01-02"), (2, 1, "uk", "fr", "2023-01-02")])))
    assert "MapInArrow" in plan and "posexplode" not in plan


def test_countries_that_a_passenger_never_visited_are_not_shuffled(spark, tables_root):
    plan = _plan(jobs.longest_run_avoiding_each_country(spark, os.path.join(tables_root, "sf0.001")))
    above = plan.split("NestedLoopJoin")[0]
    assert "Exchange" not in above and "SortMergeJoin" not in above


def test_itineraries_shuffle_the_legs_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(itineraries, "materialize", lambda df, name: written.append(name) or df)
    items = itineraries.visit_items(legs_df(spark, [(1, 1, "uk", "fr", "2023-01-02"), (1, 2, "fr", "de", "2023-01-03")]))
    assert [r.offset for r in items.orderBy("flight_id").collect()] == [0, 2]
    items.collect()
    assert written == ["visit-items"] and "ReusedExchange" in _plan(items)
