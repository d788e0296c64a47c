"""Member profiles, old crimes, table profiles, the archive and catch-up loads on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from feedmart.operators import archive, quality
from feedmart.operators import ingest as I
from feedmart.operators import normalize as N
from feedmart.plans import ingest
from feedmart.sources import landing as L
from feedmart.tables import schema_of
from landing_builder import FETCHED, landing


def test_profile_becomes_one_row_and_bad_ones_are_rejected(spark):
    profile = {
        "player_id": 3, "name": "Ann", "level": 9, "status": {"state": "Okay"}, "faction": {"faction_id": 5, "faction_name": "Five"},
        "job": {"position": "Clerk", "company_id": 8}, "chain": {"current": 2, "maximum": 10}, "energy": "70",
        "last_action": {"timestamp": 1770000000, "status": "Idle"}, "inventory": {"items": {"12": {"name": "Rope", "quantity": 2}}},
        "karma": 1.5, "donator": True, "medals": [1],
    }
    bad = {**profile, "player_id": "3"}
    good = L.good(landing(spark, [(1, "v1_user_3", 1, profile), (2, "v1_user_3", 2, bad)]))
    (r,) = N.flatten_user(good).collect()
    assert (r.user_id, r.name, r.level, r.status, r.faction_id, r.faction_name) == (3, "Ann", 9, "Okay", 5, "Five")
    assert (r.job, r.company_id, r.company_name, r.chain, r.max_chain, r.energy, r.nerve) == ("Clerk", 8, "", 2, 10, 70, 0)
    assert r.last_action == dt.datetime(2026, 2, 2, 2, 40) and r.inventory_items["item_12"].asDict() == {"name": "Rope", "quantity": 2, "equipped": False}
    profiles = N.user_profiles(good)
    assert [(x.response_id, x.reason) for x in N.user_rejects(profiles).collect()] == [(2, "player_id is not an integer")]
    assert sorted((x.field, x.value, x.value_type) for x in N.passthrough_fields(profiles).collect()) == [
        ("donator", "true", "boolean"), ("karma", "1.5", "number"),
    ]


def test_old_crimes_take_the_current_columns(spark):
    crimes = {
        "71": {"crime_name": "Heist", "success": 1, "time_started": 1770000000, "time_completed": 0, "rewards_money": "250", "participants": [4, 5]},
        "72": {"success": 0}, "x": {"success": 1}, "73": {"rewards_money": "lots"}, "74": 5,
    }
    good = L.good(landing(spark, [(1, "v1_faction_5_crimes", 1, {"crimes": crimes}), (2, "v1_faction_5_crimes", 2, {"crimes": {"x": {}}})]))
    rows = N.upgrade_legacy_crimes(good).orderBy("id").collect()
    assert [(r.id, r.name, r.status, r.rewards_money, r.participant_count, r.participant_ids) for r in rows] == [
        (71, "Heist", "completed", 250, 2, "4,5"), (72, "", "failed", 0, 0, ""),
    ]
    assert rows[0].created_at == dt.datetime(2026, 2, 2, 2, 40) and rows[0].executed_at is None
    assert [r.response_id for r in N.legacy_failed_responses(good).collect()] == [2]


def test_table_profile(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (None, ""), (4, None)], "n bigint, t string")
    n, t = quality.profile_table(table).orderBy("column_name").collect()
    assert (n.row_count, n.duplicate_rows, n.nulls, n.null_pct, n.table_null_pct) == (4, 1, 1, 25.0, 25.0)
    assert (n.min_value, n.max_value, n.mean_value, n.empty_values, n.distinct_values) == (1.0, 4.0, 2.0, None, None)
    assert (t.nulls, t.min_value, t.empty_values, t.distinct_values) == (1, None, 1, 2)


def test_backfill_replaces_only_teams_whose_walk_completed(spark):
    def window(response, team, poll, number, ids, body=None):
        return (response, f"v2_faction_{team}_crimes", poll, body or {"crimes": [{"id": i} for i in ids]}, None, number)

    rows = [window(1, 5, 1, 1, [11, 12]), window(2, 5, 1, 2, [12, 13]), window(3, 5, 1, 3, [13]),
            window(4, 6, 2, 1, [21]), window(5, 6, 2, 2, [], {"error": {"code": 5, "error": "busy"}})]
    held = spark.createDataFrame([{"faction_id": t, "id": i} for t, i in [(5, 1), (6, 2), (7, 3)]], schema_of("crime_slots"))
    load, _ = I.backfill_history(landing(spark, rows), held)
    assert sorted((r.faction_id, r.id) for r in load.table.collect()) == [(5, 11), (5, 12), (5, 13), (6, 2), (7, 3)]


def test_archive_keeps_the_latest_complete_poll_of_each_period(spark):
    def poll(response, day, body="[1]", poll_id=None):
        when = dt.datetime(2026, 3, day, 8, tzinfo=dt.timezone.utc) if day > 0 else dt.datetime(2026, 2, 28 + day, 8, tzinfo=dt.timezone.utc)
        return (response, "v2_world_items", poll_id or response, body, None, None, when)

    # Friday 20 March is the latest day; poll 7 is not usable, response 6 is a second page of poll 5
    rows = [poll(1, -20), poll(2, -1), poll(3, 1), poll(4, 12), poll(5, 19), poll(6, 19, poll_id=5), poll(7, 20, "{oops"), poll(5, 19)]
    landed = landing(spark, rows)
    kept = archive.polls_to_keep(landed)
    assert sorted((r.poll_id, r.responses, r.daily, r.weekly, r.monthly) for r in kept.collect()) == [
        (2, 1, False, False, True), (3, 1, False, True, False), (4, 1, False, True, False), (5, 2, True, True, True),
    ]
    stored = archive.archived_responses(landed, kept)
    assert sorted(r.response_id for r in stored.collect()) == [2, 3, 4, 5, 6]
    assert not stored.filter(F.col("url").contains("FAKEKEY")).count() and archive.missing_responses(stored, kept).isEmpty()
    assert archive.missing_responses(stored.filter("response_id != 6"), kept).count() == 1


def test_catching_up_goes_on_after_the_last_finished_month(spark, tmp_path):
    def crimes(response, when, ids):
        return (response, "v2_faction_5_crimes", response, {"crimes": [{"id": i} for i in ids]}, 1, None, when)

    source, target = f"{tmp_path}/tables", f"{tmp_path}/loads"
    for name in ["crime_slots", "faction_members", "item_catalog", "faction_profiles", "faction_funds"]:
        spark.createDataFrame([], schema_of(name)).write.parquet(f"{source}/{name}.parquet")
    landed = f"{source}/api_responses.parquet"
    landing(spark, [crimes(1, FETCHED, [1, 2])]).write.parquet(landed)
    ingest.catch_up_loads(spark, source, target)
    landing(spark, [crimes(2, FETCHED + dt.timedelta(days=31), [3]), (3, "v2_world_items", 3, "oops", None, None, FETCHED + dt.timedelta(days=31))]).write.mode("append").parquet(landed)
    for _ in range(2):  # the second call finds nothing to do
        audit = ingest.catch_up_loads(spark, source, target).orderBy("run_month", "endpoint").collect()
        assert [(str(r.run_month), r.endpoint, r.rows_loaded, r.success, r.error) for r in audit] == [
            ("2026-03-01", "v2_faction_5_crimes", 2, True, None),
            ("2026-04-01", "v2_faction_5_crimes", 1, True, None),
            ("2026-04-01", "v2_world_items", 0, False, "1 responses are not usable"),
        ]
