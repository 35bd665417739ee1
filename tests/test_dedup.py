"""Latest-version selection of issue records, including ties that only the summary breaks."""

from __future__ import annotations

import datetime as dt

from spikewatch.operators import dedup
from spikewatch.sources.tables import ISSUE_EVENTS_SCHEMA

T0 = dt.datetime(2025, 6, 1, 9, 0)
T1 = dt.datetime(2025, 6, 3, 9, 0)


def _events(spark, rows):
    return spark.createDataFrame(rows, ISSUE_EVENTS_SCHEMA)


def test_narrow_keys_equal_full_selection(spark):
    # Made-up issue records for the test.
    rows = [
        # exact copies
        (1, T0, 10, "Basic", "Setup", "chat", "a", T0), (1, T0, 10, "Basic", "Setup", "chat", "a", T0),
        # redelivered later with a corrected issue type
        (2, T0, 11, "Basic", "Setup", "chat", None, T0), (2, T0, 11, "Basic", "Checkout", "chat", None, T1),
        # same load time: the greater issue type wins
        (3, T0, 12, "Team", "Alpha", "web form", "x", T1), (3, T0, 12, "Team", "Beta", "web form", "x", T1),
        # tied on every leading field, different opening and account: the summary decides
        (4, T0, 13, "Team", "Setup", "email", "b", T1), (4, T1, 14, "Team", "Setup", "email", "z", T1),
        (4, T1 - dt.timedelta(days=40), 15, "Team", "Setup", "email", None, T1),
        # NULL fields sort lowest
        (5, T0, 16, None, "Setup", None, "s", T1), (5, T0, 16, "Growth", "Setup", None, "s", T1),
    ]
    ev = _events(spark, rows)
    narrow = sorted(tuple(r) for r in dedup.latest_event_keys(ev).collect())
    full = sorted(tuple(r) for r in dedup.latest_events(ev).select(
        "issue_id", "opened_at", "account_id", "product", "issue_type").collect())
    assert narrow == full
    winners = {r[0]: r for r in narrow}
    assert winners[2][4] == "Checkout" and winners[3][4] == "Beta"
    assert (winners[4][1], winners[4][2]) == (T1, 14)
    assert winners[5][3] == "Growth"


def test_latest_events_keep_all_columns(spark):
    rows = [(7, T0, 1, "Basic", "Setup", "chat", "old", T0), (7, T0, 1, "Basic", "Setup", "chat", "new", T1)]
    out = dedup.latest_events(_events(spark, rows)).collect()
    assert len(out) == 1 and out[0]["summary"] == "new" and out[0]["loaded_at"] == T1
