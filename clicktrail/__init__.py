"""clicktrail: clickstream collection and analytics on Apache Spark.

The package turns JSON interaction events into a date-partitioned event table
and answers the questions a product team asks of it: per-user histories and
summaries, leaderboards, hourly and daily counts, hour-over-hour trends,
activity scores, ingest audits and approximate sketches.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans shuffles; nothing collects event rows to the driver.

Layout:

* ``sources``   - fixed-schema readers and writers for the tables.
* ``functions`` - reusable column expressions (validation, routing, levels)
  and ranking helpers.
* ``operators`` - the batch operators, grouped by theme.
* ``plans``     - named end-to-end jobs that read a tables folder and run an
  operator with its standard parameters, plus the multi-output report jobs.
* ``streaming`` - Structured Streaming versions of ingest, counters,
  recent-event lists, daily statistics and the periodic hot-data analysis.
"""

__version__ = "0.1.0"
