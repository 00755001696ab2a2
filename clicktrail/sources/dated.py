"""Tables of which single dates are replaced, while all others keep their files.

A table is a folder.  ``data/version=<n>`` holds the dates that the n-th write
brought, one folder each, and ``dates/version=<n>`` lists for every date of the
table which write it comes from, with figures about its rows.  The list is
written last, so readers see a write as a whole or not at all, and a write that
was broken off is simply done again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.tables import newest_version


def list_dates(spark: SparkSession, root: str) -> DataFrame | None:
    """One row per date of the table: ``date``, ``version`` and figures; None before the first write."""
    version = newest_version(spark, os.path.join(root, "dates"), "version")
    return None if version is None else spark.read.parquet(os.path.join(root, "dates", f"version={version}"))


def read_dates(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The table's rows, or those of the dates from ``start`` to ``end``; no other folder is listed."""
    dates = list_dates(spark, root)
    if dates is None:
        raise ValueError(f"no table has been written to {root}")
    wanted = dates
    if start is not None:
        wanted = wanted.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        wanted = wanted.filter(F.col("date") <= F.lit(end).cast("date"))
    found = wanted.select("date", "version", "column").collect()  # a row per date
    data = os.path.join(root, "data")
    if not found:
        any_date = dates.select("version").first()
        return spark.read.option("basePath", data).parquet(os.path.join(data, f"version={any_date.version}")).drop("version").limit(0)
    folders = [os.path.join(data, f"version={r.version}", f"{r.column}={r.date}") for r in found]
    return spark.read.option("basePath", data).parquet(*folders).drop("version")


def replace_dates(rows: DataFrame, root: str, date_col: str, figures: dict[str, Column] | None = None) -> None:
    """Write ``rows`` in place of all rows that the table had for their dates.

    ``figures`` are aggregates over the rows of a date that the list of dates
    keeps.  ``rows`` may be computed from the table itself.  Without rows
    nothing is written.
    """
    spark = rows.sparkSession
    before = list_dates(spark, root)
    version = int(newest_version(spark, os.path.join(root, "dates"), "version") or 0) + 1
    path = os.path.join(root, "data", f"version={version}")
    rows.hint("rebalance", date_col).write.mode("overwrite").partitionBy(date_col).parquet(path)
    if not rows.sparkSession.read.schema(rows.schema).parquet(path).head(1):
        return
    written = spark.read.parquet(path).groupBy(F.col(date_col).alias("date"))
    new = written.agg(F.lit(version).alias("version"), F.lit(date_col).alias("column"), *[value.alias(name) for name, value in (figures or {}).items()])
    if before is not None:
        new = new.unionByName(before.join(new.select("date"), "date", "left_anti"))
    new.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "dates", f"version={version}"))
