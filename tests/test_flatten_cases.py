"""Flatten steps on small made-up payloads: row counts, defaults and whole-record rejection."""

from pyspark.sql import functions as F

from feedmart.operators import normalize as N
from feedmart.sources import landing as L
from landing_builder import landing


def crime(cid, n_slots, n_items, **extra):
    rec = {
        "id": cid, "name": "Test Job", "difficulty": 3, "status": "Successful", "created_at": 1770000000,
        "slots": [{"position": f"P{i}", "user": {"id": 100 + i, "progress": 50}, "success_chance": 70,
                   "checkpoint_pass_rate": 90} for i in range(n_slots)],
        "rewards": {"money": 1000, "items": [{"id": 7 + j, "quantity": 1} for j in range(n_items)], "respect": 5,
                    "payout": {"type": "balance", "percentage": 80, "paid_at": 1770003600}},
    }
    rec.update(extra)
    return rec


def test_slot_item_product_and_slotless(spark):
    body = {"crimes": [crime(1, 3, 2), crime(2, 0, 2)]}
    rows = N.flatten_crimes(L.good(landing(spark, [(1, "v2_faction_5_crimes", 10, body)])))
    got = rows.groupBy("id").agg(F.count("*").alias("n"), F.count("rewards_items_id").alias("items")).orderBy("id").collect()
    assert [(r.id, r.n, r.items) for r in got] == [(1, 6, 6), (2, 1, 0)]
    slotless = rows.filter("id = 2").first()
    assert slotless.slots_position is None and slotless.slots_item_requirement_is_reusable is False
    assert slotless.slots_crime_pass_rate is None and slotless.faction_id == 5


def test_defaults_and_pass_rate(spark):
    rec = {"id": 3, "slots": [{"position": "A", "user": {"id": 9}}], "rewards": {"money": 10}}
    rows = N.flatten_crimes(L.good(landing(spark, [(1, "v2_faction_5_crimes", 10, {"crimes": [rec]})]))).collect()
    r = rows[0]
    assert (r.name, r.status, r.difficulty, r.slots_user_progress, r.slots_crime_pass_rate) == ("Unknown", "Unknown", 0, 0.0, 0)
    assert r.rewards_payout_type == "" and r.rewards_respect is None and r.created_at is not None


def test_null_success_chance_rejects_whole_record(spark):
    bad = crime(4, 2, 0)
    bad["slots"][1]["success_chance"] = None
    good = L.good(landing(spark, [(1, "v2_faction_5_crimes", 10, {"crimes": [bad, crime(5, 1, 0), "junk"]})]))
    rows = N.flatten_crimes(good)
    assert [r.id for r in rows.select("id").distinct().collect()] == [5]
    q = N.quarantine(good).orderBy("record_pos").collect()
    assert [(r.record_pos, r.record_id, r.kind) for r in q] == [(0, 4, "crimes"), (2, None, "crimes")]


def test_member_null_text_and_truthiness(spark):
    members = {"members": [
        {"id": 1, "name": "A", "level": 2, "days_in_faction": 3, "status": {"details": None}, "is_in_oc": "false",
         "last_action": {"status": "Idle"}},
        {"id": 2, "name": "B", "level": None},
    ]}
    good = L.good(landing(spark, [(1, "v2_faction_5_members", 10, members)]))
    rows = N.flatten_members(good).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.status_details == "" and r.is_in_oc is True and r.last_action_status == "Idle"
    assert r.last_action_timestamp == r.server_timestamp
    legacy = N.member_rows(N.member_records(good), null_as_text=True).first()
    assert legacy.status_details == "None"


def test_items_ammo_and_mods(spark):
    items = {"items": [{"id": 1, "name": "X", "details": {"ammo": {"id": 4}, "mods": [7, 8]},
                        "value": {"market_price": "12"}, "circulation": "3.9"}]}
    r = N.flatten_items(L.good(landing(spark, [(1, "v2_world_items", 10, items)]))).first()
    assert (r.details_ammo_id, r.details_mods, r.value_market_price, r.circulation) == (4, 7, 12, None)


def test_market_currency_rounding(spark):
    body = {"points": {"buy": 1.23456789, "sell": 2.345, "total": 10},
            "items": {"1": {"name": "A", "value": 5.005}, "2": {"name": "", "value": 1}}}
    rows = N.flatten_market_currency(L.good(landing(spark, [(1, "v2_world_currency", 10, body)]))).orderBy("name").collect()
    assert [(r.currency_id, r.name, r.buy_price) for r in rows] == [(1, "A", 0.0), (1, "Points", 1.23)]


def test_error_and_empty_outcomes(spark):
    rows = [
        (1, "v2_faction_5_crimes", 10, '{"error": {"code": 14, "error": "Access paused"}}'),
        (2, "v2_faction_5_crimes", 10, "   "),
        (3, "v2_faction_5_crimes", 10, '{"crimes": ['),
        (4, "v2_faction_5_crimes", 10, "{}"),
        (5, "v2_faction_5_crimes", 10, '{"data": {"crimes": []}}'),
        (5, "v2_faction_5_crimes", 10, '{"data": {"crimes": []}}'),
    ]
    got = L.split_errors(landing(spark, rows)).orderBy("response_id").collect()
    assert [(r.outcome, r.error_code) for r in got] == [("error", 14), ("empty", None), ("malformed", None), ("empty", None), ("ok", None)]
    unwrapped = L.unwrap_envelope(landing(spark, rows)).first()
    assert unwrapped.wrapped is True and unwrapped.payload_keys == ["crimes"]


def test_non_object_slots_and_items_are_skipped(spark):
    mixed = crime(6, 2, 1)
    mixed["slots"].append("junk")
    mixed["rewards"]["items"].append(5)
    only_junk = crime(7, 0, 0)
    only_junk["slots"] = [None, "x"]
    body = {"crimes": [mixed, only_junk]}
    good = L.good(landing(spark, [(1, "v2_faction_5_crimes", 10, body)]))
    rows = N.flatten_crimes(good)
    assert rows.filter("id = 6").count() == 2 and rows.filter("id = 7").count() == 0
    assert N.quarantine(good).count() == 0


def test_member_status_changes_compares_consecutive_polls(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    polls = [
        ("Recruit", "Okay"), ("Recruit", "Okay"), ("Member", "Hospital"), ("Member", "Hospital"), ("Recruit", "Okay"),
    ]
    rows = []
    for i, (position, state) in enumerate(polls):
        body = {"members": [{**{"id": 1, "name": "A", "level": 1, "days_in_faction": 1},
                             "position": position, "status": {"state": state}}]}
        rows.append((i + 1, "v2_faction_5_members", 100 + i, body, 1, None, t0 + dt.timedelta(hours=i)))
    # a copy of the last response and a second team that never changes
    rows.append((5, "v2_faction_5_members", 104, rows[-1][3], 1, None, t0 + dt.timedelta(hours=4)))
    got = N.member_status_changes(L.good(landing(spark, rows))).orderBy("changed_at", "field").collect()
    assert [(r.field, r.old_value, r.new_value, r.changed_at - t0.replace(tzinfo=None)) for r in got] == [
        ("position", "Recruit", "Member", dt.timedelta(hours=2)),
        ("status_state", "Okay", "Hospital", dt.timedelta(hours=2)),
        ("position", "Member", "Recruit", dt.timedelta(hours=4)),
        ("status_state", "Hospital", "Okay", dt.timedelta(hours=4)),
    ]
