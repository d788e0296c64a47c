"""Estimates, the freshness check, schema changes and submitted SQL, with results worked by hand."""

import datetime as dt

from pyspark.sql import types as T
from test_report_cases import T0, crime_row, frame

from feedmart.operators import analytics as A
from feedmart.plans import checks


def test_participants_are_counted_once_a_day(spark):
    rows = [crime_row(id=i, slots_user_id=u, executed_at=T0 + dt.timedelta(days=d)) for i, u, d in [(1, 7, 0), (1, 8, 0), (2, 7, 0), (3, 7, 1)]]
    rows += [crime_row(id=4, slots_user_id=9), crime_row(id=5, slots_user_id=9, executed_at=T0, status="Failure"), crime_row(id=6, executed_at=T0)]
    got = {(r.faction_id, r.day): r.participants for r in A.approx_participants_daily(frame(spark, rows)).collect()}
    assert got == {(1, dt.date(2026, 3, 1)): 2, (1, dt.date(2026, 3, 2)): 1}


def test_pass_rates_by_difficulty(spark):
    rows = [crime_row(id=i, slots_crime_pass_rate=i) for i in range(1, 101)]
    rows += [crime_row(id=101, difficulty=2, slots_crime_pass_rate=50), crime_row(id=102), crime_row(id=103, status="Planning", slots_crime_pass_rate=1)]
    got = sorted(tuple(r) for r in A.approx_pass_rate_quantiles(frame(spark, rows)).collect())
    assert got == [(1, 100, 10, 50, 90), (2, 1, 50, 50, 50)]


def test_crimes_and_teams_per_item(spark):
    rows = [crime_row(id=i, faction_id=t, slots_item_requirement_id=item) for i, t, item in [(1, 1, 5), (1, 1, 5), (2, 1, 5), (1, 2, 5), (3, 1, 6), (4, 1, None)]]
    got = sorted(tuple(r) for r in A.approx_crimes_per_item(frame(spark, rows)).collect())
    assert got == [(5, 3, 2), (6, 1, 1)]


def test_freshness_shows_the_last_hour(spark):
    minutes = [0, 1, 30, 59, 60, 61]
    df = frame(spark, [crime_row(id=m, server_timestamp=T0 - dt.timedelta(minutes=m)) for m in minutes])
    assert [r.id for r in A.freshness_check(df).collect()] == [0, 1, 30, 59]
    assert [r.id for r in A.freshness_check(df, as_of=T0 - dt.timedelta(minutes=1), limit=3).collect()] == [1, 30, 59]


def test_values_are_no_part_of_submitted_sql(spark, sf001):
    value = "x' OR '1' = '1"
    row = checks.run_sql(spark, sf001, "SELECT :status AS given, COUNT(*) AS n FROM crime_slots WHERE status = :status", {"status": value}).first()
    assert (row.given, row.n) == (value, 0)
    totals = checks.run_sql(spark, sf001).collect()
    crimes = spark.read.parquet(f"{sf001}/crime_slots.parquet").where("status = 'Successful'")
    assert sum(r.crimes for r in totals) == crimes.select("faction_id", "id").distinct().count()
