"""The named jobs by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Every job that takes ``(spark, tables_dir, **parameters)``."""
    from spikewatch.plans import (
        accounts,
        arrivals,
        comparisons,
        conforming,
        drivers,
        events,
        marts,
        monitor,
        outlook,
        quality,
        reports,
        runs,
        scenarios,
        trends,
    )
    from spikewatch.streaming import event_counts, monthly_facts, spike_monitor

    modules = [monitor, marts, quality, events, scenarios, arrivals, accounts, reports, runs, trends,
               comparisons, conforming, drivers, outlook]
    jobs: dict[str, Callable[..., DataFrame]] = {}
    for m in modules:
        for name in getattr(m, "__all__", None) or [n for n in dir(m) if not n.startswith("_")]:
            fn = getattr(m, name)
            if callable(fn) and getattr(fn, "__module__", None) == m.__name__ and name.islower() \
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir"):
                jobs[name] = fn
    jobs["csv_feed_monitor"] = monitor.csv_feed_monitor  # takes the feed's own path
    jobs["streaming_event_counts"] = event_counts.streaming_event_counts
    jobs["streaming_monthly_facts"] = monthly_facts.streaming_monthly_facts
    jobs["streaming_spike_monitor"] = spike_monitor.streaming_spike_monitor
    return jobs


def run(spark: SparkSession, name: str, tables_dir: str, **params) -> DataFrame:
    """Run one job by name."""
    jobs = catalogue()
    if name not in jobs:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(jobs))}")
    return jobs[name](spark, tables_dir, **params)
