"""Forgetting members, and restoring from a backup, on small made-up tables."""

import datetime as dt
import json
import subprocess
import sys
from pathlib import Path

import pytest

from feedmart import session
from feedmart.operators import archive, erasure
from feedmart.plans import restore
from feedmart.session import checkpoint_root
from feedmart.tables import schema_of
from landing_builder import landing

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def table(spark, name, *rows):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema_of(name).fields) for r in rows], schema_of(name))


def made_up_tables(spark):
    crimes = {"crimes": [{"id": 7, "pay": 1.10, "slots": [{"user": {"id": "7", "progress": 3}}, {"user": {"id": 8}}, {"user": None}],
                          "rewards": {"payout": {"paid_by": 7}}}]}
    slot = {"faction_id": 1, "id": 7, "slots_user_id": 7, "slots_user_joined_at": T0, "slots_user_progress": 50.0}
    responses = [
        (1, "v1_user_7", 1, {"player_id": 7}), (2, "v1_user_77", 1, {"player_id": 77, "level": 7}),
        (3, "v2_faction_1_members", 1, '{"members": {"7": {"name": "A"}, "x": {"id": 7}, "8": {"id": 8}}, "n": 0.12345678901234567890}'),
        (4, "v2_faction_1_crimes", 1, crimes), (4, "v2_faction_1_crimes", 1, crimes),
        (5, "v2_faction_1_basic", 1, {"basic": {"leader_id": 8, "co-leader_id": "7", "members": 7}}),
        (6, "v1_faction_1_crimes", 1, {"crimes": {"7": {"participants": [7, "7", 77], "money": 7}}}),
        (7, "v2_faction_1_crimes", 1, '{"id": 7, '), (8, "v2_faction_1_crimes", 1, '{"id": 77, '), (9, "v2_faction_1_crimes", 1, ""),
    ]
    return {
        "faction_members": table(spark, "faction_members", {"id": 7}, {"id": 7}, {"id": 8, "name": "B"}, {}),
        "crime_slots": table(spark, "crime_slots", slot, {**slot, "slots_user_id": 8}, {"id": 8, "rewards_payout_paid_by": 7}, {"id": 7}),
        "faction_profiles": table(spark, "faction_profiles", {"id": 7, "leader_id": 7, "co_leader_id": 8}, {"id": 1, "leader_id": 8, "co_leader_id": 0}),
        "api_responses": landing(spark, responses),
    }


def test_workers_can_import_what_they_are_sent(spark, tmp_path):
    session.ship_library(spark)
    archive = Path(session._SHIPPED[spark.sparkContext.applicationId].name) / "feedmart.zip"
    code = "import sys; sys.path.insert(0, sys.argv[1]); import feedmart.operators.erasure as e; print(e.__file__)"
    run = subprocess.run([sys.executable, "-I", "-c", code, str(archive)], cwd=tmp_path, capture_output=True, text=True)
    assert run.stdout.startswith(str(archive)), run.stderr


def test_rows_are_matched_one_to_one(spark):
    rows = lambda *r: spark.createDataFrame(r, "endpoint string, x bigint")
    found = archive.compare_restored(rows(("a", 1), ("a", 1), ("a", None), ("b", 1)), rows(("a", 1), ("a", None), ("a", 2), ("c", 1))).collect()
    assert {r.endpoint: tuple(r)[1:] for r in found} == {"a": (3, 3, 1, 1), "b": (1, 0, 1, 0), "c": (0, 1, 0, 1)}


def test_backup_restores_snapshots_but_not_whole_histories(spark, monkeypatch):
    funds = lambda response, money: (response, "v2_faction_5_currency", response, {"currency": {"points": 1, "money": money}})
    catalog = (3, "v2_world_items", 3, {"items": [{"id": 1, "name": "Hat"}]})
    whole = landing(spark, [funds(1, 10), funds(2, 20), catalog, catalog, (4, "v2_other", 4, {})])
    found = restore.compare_loads(whole, whole.filter("response_id > 1")).collect()
    assert {r.endpoint: tuple(r)[1:] for r in found} == {
        "v2_faction_5_currency": ("currency", 2, 1, 1, 0, False), "v2_world_items": ("items", 1, 1, 0, 0, True),
    }

    def broken(*args, **settings):
        Path(args[0].root).mkdir(parents=True)
        raise OSError("made-up failure of a load")

    monkeypatch.setattr(restore.D, "load", broken)
    with pytest.raises(OSError):
        restore.compare_loads(whole, whole)
    assert not [p for p in Path(checkpoint_root(spark)).iterdir() if p.name.startswith(("expected-", "restored-"))]
