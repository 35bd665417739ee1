"""Sources and sinks: CSV round trips keep text and types, views and tables publish."""

from __future__ import annotations

import datetime as dt
import os

from oracle import normalized

from spikewatch.sources import files, storage
from spikewatch.sources.tables import DAILY_ISSUES_SCHEMA, read_daily_csv

TS = dt.datetime(2025, 6, 2, 6, 30, 15, 123456)
# Feed rows in these tests are made up for the test.


def test_daily_csv_round_trip_keeps_text_and_nulls(spark, scratch_dir):
    rows = [(" 2025-06-01", 1, "Team ", " Invoicing", 3, TS), ("06/01/2025", 2, None, "Setup", None, TS),
            ("2025-06-02", 3, "", "Add-on: Insights", -1, None), ("2025-06-02", 4, "Ünited, \"Plan\"", "x\ny", 0, TS)]
    df = spark.createDataFrame(rows, DAILY_ISSUES_SCHEMA)
    written = files.write_csv(df, os.path.join(scratch_dir, "daily_csv"))
    back = read_daily_csv(spark, written, multi_line=True, null_value="\\N")
    assert back.schema == DAILY_ISSUES_SCHEMA
    got = normalized(back.collect())
    assert got == normalized(df.collect())


def test_missing_score_table_raises_unless_allowed(spark, scratch_dir):
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        files.read_scores(spark, os.path.join(scratch_dir, "absent")).count()
    assert files.read_scores(spark, os.path.join(scratch_dir, "absent"), missing_ok=True).count() == 0


def test_materialize_view_and_table(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    storage.materialize(df, "sw_test_view", "view")
    assert spark.table("sw_test_view").count() == 2
    t = storage.materialize(df, "sw_test_table", "table", os.path.join(scratch_dir, "t"))
    assert sorted(map(tuple, t.collect())) == [(1, "a"), (2, "b")]
    assert spark.table("sw_test_table").count() == 2


def test_tables_are_versioned_never_overwritten(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    assert storage.latest_version(spark, table) is None
    first = storage.write_table(spark.createDataFrame([(1,)], "k int"), table)
    second = storage.write_table(spark.createDataFrame([(2,)], "k int"), table)
    assert [r[0] for r in first.collect()] == [1] and [r[0] for r in second.collect()] == [2]
    assert len([d for d in os.listdir(table) if d.startswith("v-")]) == 2
    assert [r[0] for r in storage.read_latest(spark, table, first.schema).collect()] == [2]


def test_scores_written_by_other_tools_read_with_declared_types(spark, scratch_dir):
    # A score file as a pandas job would write it (made up for the test): capitalised
    # booleans, plain floats, no NULL token.
    folder = os.path.join(scratch_dir, "pandas_scores")
    os.makedirs(folder)
    with open(os.path.join(folder, "scores.csv"), "w") as f:
        f.write("product,issue_type,window_days,current_count,hist_mean,hist_std,z_score,pct_above_mean,is_spike\n")
        f.write("Team,Invoicing,7,15,10.0,2.06,2.43,50.0,True\n")
        f.write("Basic,Setup,14,3,0.0,0.0,0.0,0.0,False\n")
    rows = {r["product"]: r for r in files.read_scores(spark, folder).collect()}
    assert rows["Team"]["is_spike"] is True and rows["Basic"]["is_spike"] is False
    assert rows["Team"]["current_count"] == 15 and rows["Team"]["z_score"] == 2.43
