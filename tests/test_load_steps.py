"""What loads write beside their result, and how paged, late and refused input is decided."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedmart.operators import ingest as I
from feedmart.operators import sinks as S
from feedmart.plans import checks, ingest, landing as jobs
from feedmart.session import checkpoint_root
from feedmart.sources import paging as P
from feedmart.streaming import streams as T
from feedmart.tables import column_names, schema_of
from landing_builder import FETCHED, landing

CRIMES = "v2_faction_7_crimes"
LATER = FETCHED + dt.timedelta(hours=1)


def crime(i, **more):
    return {"id": i, "name": f"job {i}", "status": "Planning", "difficulty": 1, **more}


def folder_of(spark, rows, tmp_path):
    """A folder of tables: these responses, and empty warehouse tables."""
    landing(spark, rows).write.parquet(f"{tmp_path}/api_responses.parquet")
    for name in ["crime_slots", "faction_members", "item_catalog", "faction_profiles", "faction_funds"]:
        spark.createDataFrame([], schema_of(name)).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_the_latest_page_wins_for_records_keyed_by_id(spark):
    link = {"_metadata": {"next": "more"}}
    rows = [
        (1, CRIMES, 1, {"crimes": {"5": crime(5), "6": crime(6)}, **link}, 1),
        (2, CRIMES, 1, {"crimes": {"6": crime(6), "7": crime(7)}}, 2),
        (3, CRIMES, 2, {"crimes": [crime(5), crime(5)], **link}, 1),
        (4, CRIMES, 2, {"crimes": [crime(5)]}, 2),
    ]
    got = P.merge_pages(landing(spark, rows)).select("poll_id", "page_no", "pos", "record_id").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 0, 5), (1, 2, 0, 6), (1, 2, 1, 7), (2, 1, 0, 5), (2, 1, 1, 5), (2, 2, 0, 5)]


def newest(spark, job, table):
    """The named table of the latest run of a job that works under the shared folder."""
    from pathlib import Path

    runs = sorted(Path(checkpoint_root(spark).removeprefix("file:")).glob(f"{job}-*"), key=lambda p: p.stat().st_mtime)
    return spark.read.parquet(str(runs[-1] / table))


def test_landing_jobs_write_error_log_and_partitions(spark, tmp_path):
    folder = folder_of(spark, [
        (1, CRIMES, 1, {"crimes": []}), (2, CRIMES, 2, "{broken"), (3, "v2_other", 3, {"x": 1}),
    ], tmp_path)
    assert {r.response_id: r.outcome for r in jobs.split_errors(spark, folder).collect()} == {1: "ok", 2: "malformed", 3: "ok"}
    assert [r.response_id for r in newest(spark, "split_errors", "error_log").collect()] == [2]
    jobs.route_by_endpoint(spark, folder)
    assert newest(spark, "route_by_endpoint", "responses/kind=crimes").count() == 2
    assert [r.endpoint for r in newest(spark, "route_by_endpoint", "unroutable").collect()] == ["v2_other"]


def test_each_crimes_load_adds_to_the_audit(spark, tmp_path):
    folder = folder_of(spark, [(1, CRIMES, 1, {"crimes": [crime(10), crime("x")]})], tmp_path)
    audit = f"{checkpoint_root(spark)}/load_audit/job=ingest_crime_snapshot"
    before = spark.read.parquet(audit).count() if S._exists(spark, audit) else 0
    for _ in range(2):
        assert ingest.ingest_crime_snapshot(spark, folder).count() == 1
    rows = spark.read.parquet(audit)
    assert rows.count() == before + 2
    assert tuple(rows.orderBy(F.desc("run_at")).select("endpoint", "rows_loaded", "rows_rejected").first()) == (CRIMES, 1, 1)


def test_profiles_keep_unknown_fields_and_catalog_reports_lists(spark, tmp_path):
    # a made-up member profile with one field that the table does not declare
    user = {"player_id": 3, "name": "Ann", "level": 2, "mood": "calm"}
    items = {"items": [{"id": 1, "name": "Pen", "details": {"mods": "many"}}, {"id": 2}]}
    folder = folder_of(spark, [(1, "v1_user_3", 1, user), (2, "v2_world_items", 2, items)], tmp_path)
    assert ingest.ingest_user_profiles(spark, folder).count() == 1
    assert newest(spark, "ingest_user_profiles", "ingest_user_profiles").first().extra_fields == {"mood": "calm"}
    assert [r.id for r in ingest.ingest_item_catalog(spark, folder).collect()] == [1]
    assert newest(spark, "ingest_item_catalog", "field_violations").count() == 2


def test_write_if_empty_reports_whether_it_wrote(spark, tmp_path):
    folder = folder_of(spark, [(1, "v2_faction_7_currency", 1, {"points": 4, "money": 9})], tmp_path)
    target = f"{tmp_path}/funds"
    for _ in range(2):
        assert checks.write_if_empty(spark, folder, target).select(*column_names("faction_funds")[1:]).collect() == [(7, 4, 9)]
    assert sorted(r.message for r in spark.read.parquet(f"{target}_writes").collect()) == ["batch written", "nothing written"]
