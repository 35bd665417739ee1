"""Rounding and scoring expressions with the exact arithmetic the reports rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Scale, round half to even, unscale: ``rint(x * 10^d) / 10^d`` on doubles.

    This is the floating-point rounding of NumPy's ``round``: 1.015 becomes 1.01
    because ``1.015 * 100`` is just below 101.5. ``-0.0`` is normalised to ``0.0``.
    """
    scale = float(10**digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_away(x: Column, digits: int) -> Column:
    """Scale, round half away from zero, unscale, as SQL engines round doubles.

    ``round(1.015, 2)`` gives 1.01 here (the scaled value is 101.49999...),
    unlike Spark's ``round``, which works on the decimal text and gives 1.02.
    """
    scale = float(10**digits)
    y = F.abs(x.cast("double") * F.lit(scale))
    whole = F.floor(y).cast("double")
    r = whole + F.when(y - whole >= F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.signum(x) * r / F.lit(scale) + F.lit(0.0)


def z_score(current: Column, mean: Column, std: Column) -> Column:
    """``(current - mean) / std``; 0.0 unless ``std > 0``, so flat histories never score."""
    return F.when(std > 0, (current - mean) / std).otherwise(F.lit(0.0))


def pct_above_mean(current: Column, mean: Column) -> Column:
    """``(current - mean) / mean * 100``; 0.0 unless ``mean > 0``; negative for drops."""
    return F.when(mean > 0, (current - mean) / mean * F.lit(100.0)).otherwise(F.lit(0.0))


def is_spike(z: Column, threshold: float = 2.0) -> Column:
    """One-sided, inclusive test on the unrounded z-score."""
    return z >= F.lit(threshold)


def above_one_std(total: Column, avg: Column, std: Column) -> Column:
    """Strict ``total > avg + std``; false when any side is NULL."""
    return F.coalesce(total > (avg + std), F.lit(False))


def current_spike_flag(flag: Column) -> Column:
    """A joined spike flag, false where no score row matched."""
    return F.coalesce(flag, F.lit(False))


def sample_std_from_moments(n: Column | int, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from exact integer moments.

    ``s1 = sum(x)`` and ``s2 = sum(x^2)`` are exact decimals, so
    ``n*s2 - s1^2`` is exact and the result does not depend on how rows were
    partitioned or merged. NULL when ``n < 2``.
    """
    n_col = F.lit(n) if isinstance(n, int) else n
    num = (n_col.cast("decimal(38,0)") * s2 - s1 * s1).cast("double")
    den = (n_col * (n_col - 1)).cast("double")
    return F.when(n_col >= 2, F.sqrt(F.greatest(num, F.lit(0.0)) / den))
