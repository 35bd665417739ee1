"""Running totals over groups that are spread over several tasks."""

from __future__ import annotations

from spikewatch.operators.ranges import in_ranges, with_running


def test_running_totals_cross_ranges(spark):
    rows = [(g, i, i * 7 % 5) for g, n in (("a", 300), ("b", 1), ("c", 40)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i long, v long").repartition(5)
    got = with_running(in_ranges(df, ["g", "i"], "test"), "g", ["i"], ["v"], ["i"]).collect()
    assert len(got) == len(rows)
    for r in got:
        before = [x for x in rows if x[0] == r["g"] and x[1] < r["i"]]
        assert r["v_before"] == sum(x[2] for x in before)
        assert r["v_all"] == sum(x[2] for x in rows if x[0] == r["g"])
        other = 0
        for x in before:
            other ^= x[1]
        assert r["i_before"] == other
