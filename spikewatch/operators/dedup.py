"""Latest-version selection and merges for redelivered and restated rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Version order of an issue record: latest load first, then the greatest
# issue_type, product, channel and summary (NULLs lowest).
EVENT_VERSION_ORDER = ("loaded_at", "issue_type", "product", "channel", "summary")
# Version order of a daily row: latest load first, then the greatest count (NULL lowest).
DAILY_VERSION_ORDER = ("loaded_at", "issue_count")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], parts: int | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULLs lowest), columns unchanged.

    A ``max`` over a struct whose leading fields are the ordering columns; it is
    associative and idempotent, so merging the same rows again, or in any batches or
    order, gives the same result. NULL keys group together. ``parts`` fixes how many
    partitions the keys are spread over; without it Spark chooses.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = [*order, *rest]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    # Few keys repeat: shuffled first, rows are sorted once and not also before the shuffle.
    spread = df.repartition(parts, *keys) if parts else df.repartition(*keys)
    return spread.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields]) \
        .select(*df.columns)


def merge_latest(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Merge ``incoming`` rows into a current-state table: a stored row is replaced only by
    a version greater in ``order``."""
    rows = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return latest_per_key(rows, keys, order)


def latest_events(events: DataFrame) -> DataFrame:
    """One current row per issue_id: the latest-loaded version replaces earlier ones."""
    return latest_per_key(events, ["issue_id"], EVENT_VERSION_ORDER)


def event_maxima(events: DataFrame) -> tuple[Column, Column]:
    """The two maxima that decide an issue's latest count key without its summary: the
    leading version fields (loaded_at, issue_type, product, channel) followed by
    opened_at and account_id, once as they are and once negated."""
    lead = [F.col(c) for c in EVENT_VERSION_ORDER if c != "summary"]
    o = F.unix_micros("opened_at")
    a = F.col("account_id")
    return (F.max(F.struct(*lead, o.alias("o"), a.alias("a"))).alias("hi"),
            F.max(F.struct(*lead, (-o).alias("o"), (-a).alias("a"))).alias("lo"))


def keys_from_maxima(per: DataFrame, events: DataFrame) -> DataFrame:
    """Latest count key per issue from its ``hi``/``lo`` maxima.

    When both agree, every version tied on the leading fields has the same opened_at and
    account_id, so the summary tie-break cannot change the key. Issues where they
    disagree are resolved from ``events`` with the full comparison, summaries included.
    That set is normally empty, which is looked up first: then ``events`` is not read and no
    summary is shuffled, whatever the size of the log. Pass stored maxima.
    """
    clear = F.coalesce((F.col("hi.o") == -F.col("lo.o")) & (F.col("hi.a") == -F.col("lo.a")), F.lit(False))
    decided = per.where(clear).select(
        "issue_id", F.timestamp_micros(F.col("hi.o")).alias("opened_at"), F.col("hi.a").alias("account_id"),
        F.col("hi.product").alias("product"), F.col("hi.issue_type").alias("issue_type"))
    unsure = per.where(~clear).select("issue_id")
    if unsure.isEmpty():
        return decided
    resolved = latest_events(events.join(unsure, "issue_id", "left_semi")).select(
        "issue_id", "opened_at", "account_id", "product", "issue_type")
    return decided.unionByName(resolved)


def latest_event_keys(events: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda per: per) -> DataFrame:
    """Per issue_id, the count key (opened_at, account_id, product, issue_type) of its
    latest version, without moving summaries through the shuffle: one narrow aggregation
    of the two maxima, and the full comparison only for issues they leave undecided.
    ``store`` writes the maxima and returns them reading the files, so that looking for
    undecided issues does not compute them twice.
    """
    events = events.where(F.col("issue_id").isNotNull())
    per = store(events.groupBy("issue_id").agg(*event_maxima(events)))
    return keys_from_maxima(per, events)
