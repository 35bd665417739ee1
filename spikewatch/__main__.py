"""Command line: ``python -m spikewatch JOB TABLES_DIR [--as-of D] [--param k=v] [--output PATH]``.

Runs one job and writes its result as Parquet to a new ``--output`` folder (an existing
one is an error, never overwritten) or prints the first rows.
Session settings come from ``spark-submit`` / ``spark-defaults.conf``; the ones set here
only fill gaps (adaptive execution and UTC for printing).
"""

from __future__ import annotations

import argparse

from spikewatch import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spikewatch", description=__doc__)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--as-of", dest="as_of", help="scoring date, yyyy-MM-dd")
    parser.add_argument("--param", action="append", default=[], help="extra parameter k=v (repeatable)")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(jobs.catalogue())))
        return
    if not args.tables_dir:
        parser.error("tables_dir is required")
    from pyspark.sql import SparkSession

    spark = (SparkSession.builder.appName(f"spikewatch-{args.job}")
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.session.timeZone", "UTC")
             .getOrCreate())
    params: dict[str, object] = {}
    if args.as_of:
        params["as_of"] = args.as_of
    for kv in args.param:
        k, _, v = kv.partition("=")
        params[k] = int(v) if v.lstrip("-").isdigit() else v
    df = jobs.run(spark, args.job, args.tables_dir, **params)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
