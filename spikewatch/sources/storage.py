"""Where jobs write their tables, and how tables are versioned.

Outputs go under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach, or the one set with ``SparkContext.setCheckpointDir``. Only a local run
may do without either: then a ``spikewatch`` folder under the SQL warehouse is used.

Every table has one writer at a time: two merges into one table at once would start from
the same version, and the later commit would hide the earlier one's rows.

Nothing is ever deleted or overwritten. Rebuilding a table writes a complete new
version in a fresh folder ``<table>/v-<time>-<id>`` and then appends the folder's name
to the table's small commit table ``<table>/commits``. Readers take the newest committed
version, so a job stopped half-way never leaves a damaged table behind: its folder was
never committed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUBDIR = "spikewatch"
_VERSION_PREFIX = "v-"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    It must be stable across sessions, so that a restarted stream finds its checkpoint:
    the configured ``spark.checkpoint.dir``, else the parent of the context's checkpoint
    folder (Spark adds a new subfolder for each session), else, in a local run, a folder
    under the SQL warehouse. On a cluster a missing setting is an error, as executors would
    each write to their own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    own = spark.sparkContext.getCheckpointDir()
    if not root and own:
        root = own.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + _SUBDIR + "-checkpoints"
    if own is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """A stable folder for one job's outputs, distinct for distinct inputs and parameters."""
    tag = hashlib.sha1("|".join(str(i) for i in inputs).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{_SUBDIR}/{job}-{tag}"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def new_version(table: str) -> str:
    """A fresh folder for one complete version of ``table``; names sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table.rstrip('/')}/{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, table: str, folder: str) -> None:
    """Record ``folder`` as a complete version of ``table`` (an append; nothing is removed)."""
    name = folder.rstrip("/").rsplit("/", 1)[1]
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(name, stamp)], "version string, committed_at timestamp")
     .coalesce(1).write.mode("append").parquet(f"{table.rstrip('/')}/commits"))


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed version of ``table``, or None when there is none."""
    try:
        commits = spark.read.schema("version string, committed_at timestamp").parquet(
            f"{table.rstrip('/')}/commits")
        newest = commits.agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    return None if newest is None else f"{table.rstrip('/')}/{newest}"


def read_latest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed version of a Parquet table, or None when there is none."""
    folder = latest_version(spark, table)
    return None if folder is None else spark.read.schema(schema).parquet(folder)


def write_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a complete new version of ``table``, commit it, and return a
    DataFrame reading it.

    Reading the written files cuts the lineage, so later steps and retries start from
    the stored table instead of recomputing the plan. Earlier versions stay in place.
    """
    target = new_version(table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    commit_version(df.sparkSession, table, target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return a DataFrame reading the files.

    For steps inside one job, which nothing reads later: there is no commit. Later steps start
    from the files, so a lost executor costs the tasks it was running, not the steps before.
    Every call writes a new folder; the cluster's retention policy for ``spark.checkpoint.dir``
    removes them.
    """
    path = f"{shared_root(df.sparkSession)}/{_SUBDIR}/work/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy DataFrame as a temporary view, as staging models are."""
    df.createOrReplaceTempView(name)
    return df


def materialize(df: DataFrame, name: str, kind: str, path: str | None = None) -> DataFrame:
    """Publish a model: ``kind="view"`` as a lazy temporary view, ``kind="table"`` as a
    new complete version of the Parquet table at ``path``, also published as a view."""
    if kind == "view":
        return publish_view(df, name)
    if kind != "table" or path is None:
        raise ValueError("kind must be 'view', or 'table' with a path")
    return publish_view(write_table(df, path), name)
