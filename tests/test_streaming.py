"""Streaming jobs: the result after all input equals the batch job, also across a restart
in the middle of the input and a rerun with nothing new (no double counting)."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from helpers import tables
from oracle import normalized

from spikewatch.operators.detect import PRODUCT_KEYS, mtd_scores
from spikewatch.operators.staging import counted_rows
from spikewatch.plans import events, marts
from spikewatch.sources.tables import read_daily
from spikewatch.streaming import event_counts, monthly_facts, spike_monitor


def _split(src: str, dst: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files in row order, as deliveries would arrive."""
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dst, f"part-{i}.parquet")
        paths.append(p)
        pq.write_table(t.slice(i * step, step), p)
    return paths


def _stage(files: list[str], staging: str, live: str, upto: int) -> None:
    for p in files[:upto]:
        target = os.path.join(live, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.mark.parametrize("job", ["facts", "scores", "counts"])
def test_restart_and_rerun_match_batch(spark, scratch_dir, job):
    d = tables("sf0.01")
    staging, live, out = (os.path.join(scratch_dir, x) for x in ("staging", "live", "out"))
    name = "issue_events" if job == "counts" else "daily_issues"
    table, neighbour = (os.path.join(live, f"{name}{x}.parquet") for x in ("", "_old"))
    for p in (staging, table, neighbour):
        os.makedirs(p)
    files = _split(os.path.join(d, f"{name}.parquet"), staging, 4)

    def run():
        if job == "facts":
            return monthly_facts.run(spark, live, out)
        if job == "scores":
            return spike_monitor.run(spark, live, out)
        return event_counts.run(spark, live, out)

    _stage(files, staging, neighbour, 3)  # another table of a similar name is not read
    _stage(files, staging, table, 2)
    run()
    _stage(files, staging, table, 4)
    first = normalized(run().collect())
    again = normalized(run().collect())
    if job == "facts":
        expected = marts.facts_frame(spark, d)
    elif job == "scores":
        expected = mtd_scores(counted_rows(read_daily(spark, d)), "2025-06-24", PRODUCT_KEYS)
    else:
        expected = events.daily_counts_from_events(spark, d)
    want = normalized(expected.collect())
    assert first == want
    assert again == want


def test_one_stream_serves_any_run_date(spark, scratch_dir):
    d = tables("sf0.01")
    live, out = os.path.join(scratch_dir, "live"), os.path.join(scratch_dir, "out")
    table = os.path.join(live, "daily_issues.parquet")
    os.makedirs(table)
    _split(os.path.join(d, "daily_issues.parquet"), table, 2)
    spike_monitor.run(spark, live, out, "2025-06-24")
    for as_of in ("2025-05-31", "2025-06-03"):
        got = normalized(spike_monitor.run(spark, live, out, as_of).collect())
        want = normalized(mtd_scores(counted_rows(read_daily(spark, d)), as_of, PRODUCT_KEYS).collect())
        assert got == want


def test_single_file_table_streams_in_batches(spark, scratch_dir):
    d = tables("sf0.001")
    got = normalized(monthly_facts.run(spark, d, scratch_dir, batch_bytes=1000).collect())
    assert got == normalized(marts.facts_frame(spark, d).collect())
