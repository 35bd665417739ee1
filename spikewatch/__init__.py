"""spikewatch: month-to-date spike detection, monthly marts, data-quality checks and
alert/report content for keyed daily count series, built as Spark DataFrame jobs.

Layout:

* ``functions`` - column expressions (date parsing, rounding, severity, text).
* ``sources`` - table schemas, readers, writers and the shared output folder.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (detector, marts,
  quality checks, dedup, scenarios, ranking, reports).
* ``plans`` - the named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the counting, facts and detector jobs.
"""

__version__ = "0.1.0"
