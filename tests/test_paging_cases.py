"""Backfill walks and page merging on small made-up polls."""

from feedmart.sources import paging as P
from landing_builder import landing


def crimes(*ids):
    return {"crimes": [{"id": i, "status": "Successful"} for i in ids]}


def test_walk_stops_at_first_window_without_new_ids(spark):
    rows = [
        (1, "v2_faction_5_crimes", 50, crimes(9, 8), None, 1),
        (2, "v2_faction_5_crimes", 50, crimes(8, 7), None, 2),
        (3, "v2_faction_5_crimes", 50, crimes(7), None, 3),
        (4, "v2_faction_5_crimes", 50, crimes(5), None, 4),
        (4, "v2_faction_5_crimes", 50, crimes(5), None, 4),
    ]
    land = landing(spark, rows)
    w = P.backfill_windows(land).first()
    assert (w.windows_used, w.stop_window, w.stop_reason, w.complete) == (2, 3, "no_new_id", True)
    got = sorted((r.id, r.window_no, r.pos) for r in P.dedup_by_id(land).collect())
    assert got == [(7, 2, 1), (8, 1, 1), (9, 1, 0)]


def test_walk_reports_errors_and_gaps(spark):
    err = '{"error": {"code": 5, "error": "Too many requests"}}'
    land = landing(spark, [
        (1, "v2_faction_5_crimes", 60, crimes(1), None, 1), (2, "v2_faction_5_crimes", 60, err, None, 2),
        (3, "v2_faction_5_crimes", 61, crimes(1), None, 1), (4, "v2_faction_5_crimes", 61, crimes(2), None, 3),
    ])
    got = {r.poll_id: (r.windows_used, r.stop_reason, r.complete) for r in P.backfill_windows(land).collect()}
    assert got == {60: (1, "error", False), 61: (1, "missing", False)}


def test_pages_follow_next_links(spark):
    land = landing(spark, [
        (1, "v2_faction_5_crimes", 70, {**crimes(1, 2), "_metadata": {"next": "https://x?offset=2"}}, 1),
        (2, "v2_faction_5_crimes", 70, {**crimes(2, 3), "_metadata": {"next": ""}}, 2),
        (3, "v2_faction_5_crimes", 70, crimes(4), 3),
        (4, "v2_faction_5_crimes", 71, {**crimes(5), "_metadata": {"next": "https://x?offset=1"}}, 1),
    ])
    got = sorted((r.poll_id, r.page_no, r.pos, r.record_id, r.complete) for r in P.merge_pages(land).collect())
    assert got == [(70, 1, 0, 1, True), (70, 1, 1, 2, True), (70, 2, 0, 2, True), (70, 2, 1, 3, True), (71, 1, 0, 5, False)]
