"""Build small landing tables from JSON bodies for tests (all bodies here are made up)."""

from __future__ import annotations

import datetime as dt
import json

from feedmart.tables import LANDING_SCHEMA

FETCHED = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def landing(spark, rows):
    """rows: (response_id, endpoint, poll_id, body[, page_no, window_no, fetched_at])."""
    out = []
    for r in rows:
        rid, endpoint, poll, body = r[:4]
        page = r[4] if len(r) > 4 else None
        window = r[5] if len(r) > 5 else None
        fetched = r[6] if len(r) > 6 else FETCHED
        text = body if isinstance(body, str) else json.dumps(body)
        out.append((rid, endpoint, poll, fetched, page, window, f"https://api.example.test/x?key=FAKEKEY{rid:04d}", text))
    return spark.createDataFrame(out, LANDING_SCHEMA)
