"""Components, hot keys, field splitting and month arithmetic on rows that once went wrong."""

from __future__ import annotations

import csv
import os

import pytest
from helpers import  rows_of
from wayfare.operators import graph
from wayfare.operators.graph import connected_components, spread_join
from wayfare.sources.feeds import split_csv, unquote


def test_components_of_a_long_path_a_hub_and_a_loop(spark):
    path = [(k, k + 1) for k in range(1000, 1600)]
    hub = [(5000, 5001 + k) for k in range(800)]
    edges = spark.createDataFrame(path + hub + [(9, 9), (None, 3)], "src long, dst long")
    labels = dict(rows_of(connected_components(edges)))
    assert {labels[k] for k in range(1000, 1601)} == {1000}
    assert {labels[k] for k in range(5000, 5801)} == {5000}
    assert labels[9] == 9 and 3 not in labels


def test_spread_join_matches_a_plain_join_when_one_key_has_most_rows(spark):
    left = spark.range(9000).selectExpr("id", "if(id % 10 = 0, id, if(id % 10 = 1, null, 7)) AS key")
    right = spark.createDataFrame([(7, "a"), (20, "b"), (None, "c")], "key long, name string")
    for how in ("inner", "left", "left_anti"):
        plain = left.join(right, "key", how)
        assert sorted(map(str, spread_join(left, right, "key", how).select(plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_only_rows_of_hot_keys_are_copied(spark):
    left = spark.range(20_000).selectExpr("if(id % 10 = 0, id, 7) AS key")
    right = spark.range(100).withColumnRenamed("id", "key")
    copies = graph.copy_hot_rows(right, graph.hot_keys(graph.rows_by_key(left, ["key"]), ["key"]), ["key"])
    parts = -(-18_000 // graph.HOT_ROWS)
    assert dict(rows_of(copies.groupBy("key").count())) == {k: parts if k == 7 else 1 for k in range(100)}


def test_fields_split_like_an_independent_csv_parser(spark):
    long_field = "x" * 100_000
    lines = [",Shi,Ulp", '1,"a, b","c ""d"""', "1,,", f'1,"{long_field}",z', '2,"' + '""' * 5000 + '",q', "7"]
    df = spark.createDataFrame(list(enumerate(lines)), "k int, line string").orderBy("k")
    got = [[spark_field for spark_field in r[0]] for r in df.selectExpr("line").select(split_csv(df.line)).collect()]
    undone = [[f[1:-1].replace('""', '"') if f.startswith('"') else f for f in fields] for fields in got]
    assert undone == [next(csv.reader([line])) for line in lines]
    quoted = df.where("k = 1").select(unquote(split_csv(df.line)[2])).first()[0]
    assert quoted == 'c "d"'
