"""Inputs that real landings hold: folders of part files, empty batches, near-numbers and unusual field names."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedmart.functions import variant as V
from feedmart.operators import sinks
from feedmart.operators import reports
from feedmart.operators.children import normalize_children
from feedmart.sources import landing as L


def test_an_empty_partitioned_batch_replaces_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "team long, name string")
    assert sinks.write_replace(rows, str(tmp_path), ["team"])
    assert not sinks.write_replace(rows.limit(0), str(tmp_path), ["team"])
    assert sinks.read_current(spark, str(tmp_path)).count() == 1


def test_only_numbers_count_as_numeric_text(spark):
    values = ['"7"', '" 78.9 "', '"7d"', '"NaN"', '"Infinity"', '"1e3"', "5", "2.5", "true", '""']
    v = F.parse_json("j")
    got = spark.createDataFrame([(x,) for x in values], "j string").select(V.as_long(v), V.as_double(v)).collect()
    assert [r[0] for r in got] == [7, 78, None, None, None, 1000, 5, 2, None, None]
    assert [r[1] for r in got] == [7, 78.9, None, None, None, 1000, 5, 2.5, None, None]


def test_unusual_field_names(spark):
    rec = '{"co-leader_id": 5, "VOIDED": "x", "nothing": null, "in": {"a b": 1}, "list": [{"OBJECT": 2}]}'  # made up for the test
    tables = normalize_children(spark.createDataFrame([(1, rec)], "k long, j string").select("k", F.parse_json("j").alias("rec")), "t", ["k"])
    row = tables["t"].first().asDict()
    assert (row["co-leader_id"], row["VOIDED"], row["nothing"], row["in_a b"]) == (5, "x", None, 1)
    assert tables["t_list"].first()["OBJECT"] == 2


def test_a_body_past_the_parsers_limit_is_not_called_malformed(spark):
    text = F.concat(F.lit('"'), F.repeat(F.lit("x"), F.col("n").cast("int")), F.lit('"'))
    bodies = spark.createDataFrame([(9,), (130 * 1024 * 1024,)], "n long").select(text.alias("body"))
    got = L.parse(bodies).select(L.outcome(F.col("body"), F.col("doc")).alias("outcome")).collect()
    assert sorted(r.outcome for r in got) == ["ok", "too_large"]


def test_rows_without_a_key_keep_their_place_in_a_lookup(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b"), (3, "c")], "k long, v string")
    right = spark.createDataFrame([(1, "one"), (None, "none")], "id long, name string")
    got = reports.left_join_nonnull(left, right, [("k", "id")], ["name"]).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "a", "one"), (3, "c", None), (None, "b", None), (None, "b", None)]
