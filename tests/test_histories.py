"""Anomalies, treasury forecasts, member ratings, repaired times and outages on small made-up histories."""

import datetime as dt
import math
import random
import statistics
import tempfile

import numpy as np

from feedmart.operators import histories
from feedmart.streaming import outages
from feedmart.tables import schema_of
from landing_builder import landing

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def naive(t):
    return t.replace(tzinfo=None)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def funds(spark, rows):
    return spark.createDataFrame([(at(h), team, points, money) for h, team, money, points in rows], schema_of("faction_funds"))


def test_anomalies_equal_a_plain_computation(spark):
    draw = random.Random(4)
    hours = sorted(draw.sample(range(2000), 60))
    money = {h: draw.choice([0, 10_000_000]) if draw.random() < 0.1 else 5_000_000 + draw.randrange(90_000) for h in hours}
    # points rise by one each hour but for a single jump, so the usual distance from the median is 0
    points = {h: h + (500 if h >= hours[30] else 0) for h in hours}
    rows = [(h, 7, money[h], points[h]) for h in hours]
    rows += rows[:9] + [(hours[5], 7, -1, -1), (3, 8, 4, 4)]
    empty = spark.createDataFrame([], schema_of("faction_profiles"))
    got = {(r.metric, r.from_at): r for r in histories.detect_anomalies(funds(spark, rows), empty).collect()}
    rates = [(money[b] - money[a]) / (b - a) for a, b in zip(hours, hours[1:])]
    typical = statistics.median(rates)
    spread = statistics.median(abs(r - typical) for r in rates)
    want = {naive(at(a)): abs(r - typical) / (1.4826 * spread) for a, r in zip(hours, rates)}
    want = {a: score for a, score in want.items() if score > 3.5}
    assert want and {a for metric, a in got if metric == "money"} == set(want)
    assert all(math.isclose(got["money", a].score, score) for a, score in want.items())
    jump = got["points", naive(at(hours[29]))]
    assert [m for m, _ in got].count("points") == 1 and jump.score is None and jump.typical == 1


def test_forecast_follows_steady_growth_and_keeps_teams_apart(spark):
    rows = [(24 * d + 5, 1, 1_000_000 * d, 0) for d in range(60)] + [(24 * d, 1, 3, 0) for d in range(60)]
    draw = random.Random(1)
    noisy = {d: 5_000_000 + draw.randrange(-900_000, 900_000) for d in range(60)}
    rows += [(24 * d, 2, m, 0) for d, m in noisy.items()] * 2
    rows += [(24 * 50, 3, 77, 0), (24 * 55, 4, 99, 0)]  # polled once; polled only in the last week
    got = histories.forecast_treasury(funds(spark, rows)).collect()
    assert len(got) == 3 * 14 == len({(r.faction_id, r.day) for r in got}) and {r.faction_id for r in got} == {1, 2, 3}
    assert all(0 <= r.low <= r.expected_money <= r.high for r in got)
    assert {r.day for r in got if r.holdout} == {at(24 * d).date() for d in range(53, 60)}
    for r in got:
        day = (r.day - T0.date()).days
        if r.faction_id == 1:
            assert math.isclose(r.expected_money, 1_000_000 * day, rel_tol=1e-9)
        if r.faction_id == 3:
            assert r.expected_money == 77
    held = [r for r in got if r.faction_id == 2 and r.holdout]
    off = [abs(r.expected_money - noisy[(r.day - T0.date()).days]) for r in held]
    assert max(off) < 1_500_000 and held[0].high > held[0].expected_money > held[0].low
    # the last week's own money has no part in the rows that are held out
    changed = [(h, t, 10 * m if h >= 24 * 53 else m, p) for h, t, m, p in rows]
    again = {(r.faction_id, r.day): r for r in histories.forecast_treasury(funds(spark, changed)).collect()}
    assert all(again[r.faction_id, r.day] == r for r in got if r.holdout)


def crime_slots(spark, crimes):
    """Rows of crime_slots from (team, id, name, difficulty, status, members)."""
    rows = [(t, i, n, d, s, u) for t, i, n, d, s, users in crimes for u in users or [None]]
    return spark.createDataFrame(rows, "faction_id bigint, id bigint, name string, difficulty bigint, status string, slots_user_id bigint")


def test_late_responses_and_restarts_correct_outages(spark):
    down = {"error": {"code": 8, "error": "made-up outage"}}
    say = lambda response, poll, hours, body: (response, "v2_faction_5_basic", poll, body, 1, None, at(hours))
    first = [say(1, 1, 1, {"a": 1}), say(2, 2, 2, down), say(3, 3, 3, "{oops"), say(5, 5, 5, down)]
    late = [say(4, 4, 4, {"a": 1}), say(6, 6, 6, {"a": 1}), say(2, 2, 2, down), say(7, 3, 3, {"error": {"code": 5}})]
    source, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="outages-")

    def land_and_report(rows):
        landing(spark, rows).coalesce(1).write.mode("append").parquet(source)
        outages.stream_response_facts(spark, source, f"{work}/facts", f"{work}/checkpoint")
        found = outages.outages(outages.read_facts(spark, f"{work}/facts")).orderBy("started_at").collect()
        return [(r.first_poll_id, r.started_at, r.ended_at, r.polls, r.bad_responses, r.error_codes) for r in found]

    hour = lambda h: naive(at(h))
    assert outages.outages(outages.read_facts(spark, f"{work}/facts")).count() == 0
    assert land_and_report(first) == [(2, hour(2), None, 3, 3, [8])]
    assert land_and_report(late) == [(2, hour(2), hour(4), 2, 3, [5, 8]), (5, hour(5), hour(6), 1, 1, [8])]
