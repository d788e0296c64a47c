"""Registered transforms in the scheduled load, table management, and identical rows (all data made up)."""

from __future__ import annotations

import pytest
from feedmart.operators import normalize as N
from feedmart.operators import quality as Q
from feedmart.plans import checks
from feedmart.sources import landing as L
from landing_builder import landing
from test_load_steps import folder_of


def profile(**items):
    return {"player_id": 3, "name": "Ann", "inventory": {"items": {k.strip("_"): v for k, v in items.items()}}}


def test_managed_tables_are_dropped(spark, tmp_path):
    before = {t.name for t in spark.catalog.listTables()}
    described = checks.manage_tables(spark, folder_of(spark, [], tmp_path)).collect()
    assert {r.rows for r in described} == {0} and len({r.table_name for r in described}) == 5
    assert {t.name for t in spark.catalog.listTables()} == before


def test_identical_rows_are_told_apart_by_null_columns(spark):
    df = spark.createDataFrame([("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), ("a", "", 1.0), ("", "a", 0.0), ("", "a", -0.0)], "x string, y string, z double")
    assert Q.duplicate_rows(df).first()[0] == 2
    plan = df._jdf and Q.duplicate_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert all("x#" not in line and "y#" not in line for line in plan.splitlines() if "Exchange" in line)


def test_item_numbers_in_text_must_be_whole(spark):
    details = {"coverage_value": "3.9", "stealth_level": "3", "mods": []}
    rows = N.flatten_items(L.good(landing(spark, [(1, "v2_world_items", 1, {"items": [{"id": 1, "details": details}, {"id": 2, "details": {"coverage_value": 3.9}}]})])))
    assert sorted((r.id, r.details_coverage_value, r.details_stealth_level) for r in rows.collect()) == [(1, None, 3.0), (2, 3.9, None)]
