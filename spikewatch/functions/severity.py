"""Severity tiers of flagged rows, graded on the rounded z-score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier thresholds on the rounded z-score, with each tier's label, colour and marker.
CRITICAL_Z = 5.0
HIGH_Z = 3.0
TIERS = (
    ("CRITICAL", "#dc2626", "🔴"),
    ("HIGH", "#ea580c", "🟠"),
    ("ELEVATED", "#ca8a04", "🟡"),
)
# Status colours of a report: red with spikes, green when all clear.
SPIKE_STATUS_COLOR = "#dc2626"
CLEAR_STATUS_COLOR = "#16a34a"


def _pick(z: Column, idx: int) -> Column:
    crit, high, elev = (t[idx] for t in TIERS)
    return F.when(z >= CRITICAL_Z, F.lit(crit)).when(z >= HIGH_Z, F.lit(high)).otherwise(F.lit(elev))


def severity_label(z: Column) -> Column:
    """CRITICAL for z >= 5, HIGH for z >= 3, else ELEVATED."""
    return _pick(z, 0)


def severity_color(z: Column) -> Column:
    """Hex colour of the tier."""
    return _pick(z, 1)


def severity_marker(z: Column) -> Column:
    """Emoji marker of the tier."""
    return _pick(z, 2)


def severity_legend() -> str:
    """What the markers mean, worst tier first."""
    ranges = (f"z-score of {CRITICAL_Z:g} or more", f"{HIGH_Z:g} or more", "any lower alert")
    return "; ".join(f"{marker} {label.lower()}: {which}" for (label, _, marker), which in zip(TIERS, ranges))


def severity_rank(z: Column) -> Column:
    """3 for CRITICAL, 2 for HIGH, 1 for ELEVATED; used to take the worst tier of a group."""
    return F.when(z >= CRITICAL_Z, F.lit(3)).when(z >= HIGH_Z, F.lit(2)).otherwise(F.lit(1))


def severity_of_rank(r: Column) -> Column:
    """Inverse of :func:`severity_rank`; NULL stays NULL."""
    return F.when(r == 3, F.lit(TIERS[0][0])).when(r == 2, F.lit(TIERS[1][0])).when(r == 1, F.lit(TIERS[2][0]))
