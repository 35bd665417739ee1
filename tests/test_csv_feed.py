"""The detector on CSV files: any text, any column order, any number of files."""

from __future__ import annotations

import os

import pytest
from helpers import tables
from oracle import assert_same, normalized

from spikewatch.plans import monitor
from spikewatch.sources.csv_feed import FEED_COLUMNS, read_feed, write_feed
from spikewatch.sources.tables import read_daily

SCHEMA = ", ".join(f"{c} {kind}" for c, kind in FEED_COLUMNS.items())
# Made up for the test: text that CSV readers like to damage.
TEXTS = [None, "", " ", " a ", "a,b", 'say "x"', '"', '""', "\\", "a\\", '\\"', "x\ny", "x\r\ny", "x\r", "\n", "\\N", "null",
         "NULL", "n/a", "nan", "#x", "'", "\t", "ü ", ",", "date"]


def test_any_text_comes_back(spark, scratch_dir):
    rows = [("2025-06-01", a, b, n) for n, a in enumerate(TEXTS) for b in TEXTS] + [(None, "p", "t", None), ("", "p", "t", -1)]
    df = spark.createDataFrame(rows, SCHEMA)
    folder = write_feed(df.repartition(3), os.path.join(scratch_dir, "feed"))
    assert normalized(read_feed(spark, folder).collect()) == normalized(rows)


def write(folder: str, **files: str) -> str:
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_columns_are_found_by_name(spark, scratch_dir):
    folder = write(os.path.join(scratch_dir, "mixed"),
                   a="date,product,issue_type,issue_count\n2025-06-01,P,T,1\n2025-06-02,P,T,2\n",
                   b='issue_count,note,"product",date,issue_type\n3,"x\ny",P,2025-06-03,T\n',
                   c="product,issue_type,issue_count,date\n")
    assert normalized(read_feed(spark, folder).collect()) == [(f"2025-06-0{n}", "P", "T", n) for n in (1, 2, 3)]


def test_plain_files_are_split_between_tasks(spark, scratch_dir):
    head = "date,product,issue_type,issue_count\n"
    plain = "".join(f'2025-06-01,"P, ""x""",T,{n}\n' for n in range(20_000))
    folder = write(os.path.join(scratch_dir, "large"), a=head + plain)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        feed = read_feed(spark, folder)
        assert feed.rdd.getNumPartitions() > 3
        assert sorted(r["issue_count"] for r in feed.collect()) == list(range(20_000))
        # One text with a line break: this file is read whole, the other one still in parts.
        both = write(os.path.join(scratch_dir, "both"), a=head + plain, b=head + plain + '2025-06-01,"x\ny",T,-5\n')
        rows = read_feed(spark, both).collect()
        assert len(rows) == 40_001 and [r["product"] for r in rows if r["issue_count"] == -5] == ["x\ny"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_carriage_returns_end_lines_where_the_header_has_one(spark, scratch_dir):
    folder = write(os.path.join(scratch_dir, "crlf"), a="date,product,issue_type,issue_count\r\n2025-06-01,P,T,7\r\n",
                   b="issue_count,date,product,issue_type\r\n8,2025-06-02,P,\"T\"\r\n")
    assert normalized(read_feed(spark, folder).collect()) == [("2025-06-01", "P", "T", 7), ("2025-06-02", "P", "T", 8)]


def test_missing_column_and_header_alone(spark, scratch_dir):
    with pytest.raises(ValueError, match="issue_count"):
        read_feed(spark, write(os.path.join(scratch_dir, "short"), a="date,product,issue_type\n2025-06-01,P,T\n"))
    empty = write(os.path.join(scratch_dir, "empty"), a="date,product,issue_type,issue_count\n")
    assert monitor.csv_feed_monitor(spark, empty).collect() == []


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_scores_equal_those_of_the_table(spark, scratch_dir, sf):
    if not os.path.isdir(tables(sf)):
        pytest.skip(f"no {sf} tables")
    folder = write_feed(read_daily(spark, tables(sf)).repartition(4), os.path.join(scratch_dir, "feed"))
    assert_same(monitor.csv_feed_monitor(spark, folder), monitor.MTD_SCORES_SQL, tables(sf))
