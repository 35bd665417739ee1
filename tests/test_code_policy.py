"""Design rules of the library, checked on its source: it never overwrites or deletes
stored data, and the monitoring jobs stay on the JVM (no Python UDFs or Python state).
Optional parts may run Python in tasks."""

from __future__ import annotations

import pathlib
import re

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "spikewatch"
SOURCES = {p: p.read_text() for p in LIBRARY.rglob("*.py")}
JOBS = {p: s for p, s in SOURCES.items() if p.parent == LIBRARY
        or p.parent.name in ("functions", "operators", "plans", "sources", "streaming")}


def _hits(pattern: str, sources: dict[pathlib.Path, str] = SOURCES) -> list[str]:
    rx = re.compile(pattern)
    return [f"{p.name}:{i}" for p, src in sources.items() for i, line in enumerate(src.splitlines(), 1)
            if rx.search(line)]


def test_no_overwrite_or_delete():
    assert not _hits(r'mode\(\s*"overwrite"'), "tables are versioned, never overwritten"
    assert not _hits(r"\b(shutil\.rmtree|os\.remove|os\.unlink|\.delete\()"), "nothing is deleted"


def test_no_python_udfs_or_python_state():
    assert not _hits(r"\b(pandas_udf|udf\(|applyInPandas|mapInPandas|applyInPandasWithState|\.rdd\b)", JOBS)


def test_no_local_checkpoint_or_driver_loops():
    assert not _hits(r"localCheckpoint")
    assert not _hits(r"toPandas\(", JOBS)
