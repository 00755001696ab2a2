"""Command line: run a named job or start a long-running streaming job.

Examples::

    spark-submit clicktrail/cli.py list
    spark-submit clicktrail/cli.py run hot_event_types --tables /data/clickstream --out /data/reports/hot
    spark-submit clicktrail/cli.py stream hot-analysis --events /data/clickstream/stored_events \\
        --out /data/hot --checkpoint /data/checkpoints/hot --trigger "5 minutes"

``run`` writes the job's result as Parquet to ``--out`` (``--show`` prints the
first rows instead).  ``stream`` starts a query with a processing-time
trigger and waits until it is stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicktrail.plans import catalog, jobs
from clicktrail.schema import COLLECT_REQUEST, STORED_EVENT, TOPIC_RECORD
from clicktrail.session import build_session
from clicktrail.streaming import counters, daily_stats, hot_analysis, ingest, live_counters, recent
from clicktrail.streaming.common import stream_table


def named_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, tables_dir)`` job of the catalog and the job modules."""
    found = {}
    for module in (catalog, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _start_stream(spark: SparkSession, args: argparse.Namespace):
    trigger = {"processingTime": args.trigger} if args.trigger else None
    files = args.max_files_per_trigger
    if args.job == "ingest":
        source = stream_table(spark, args.events, TOPIC_RECORD, files)
        return ingest.start_event_ingest(source, args.out, args.checkpoint, trigger=trigger)
    if args.job == "collect":
        source = stream_table(spark, args.events, COLLECT_REQUEST, files)
        return ingest.start_collection(source, args.out, args.checkpoint, trigger=trigger)
    events = stream_table(spark, args.events, STORED_EVENT, files)
    compact = args.compact_every
    if args.job in ("type_counts", "user_counts", "hourly_counts", "daily_counts"):
        return counters.start_counter(events, args.job, args.out, args.checkpoint, trigger=trigger, compact_every=compact)
    if args.job == "recent-lists":
        return recent.start_recent_lists(events, args.out, args.checkpoint, trigger=trigger, compact_every=compact)
    if args.job == "daily-stats":
        return daily_stats.start_daily_stats(events, args.out, args.checkpoint, trigger=trigger, compact_every=compact)
    if args.job == "live-counters":
        return live_counters.start_live_counters(events, args.out, args.checkpoint, trigger=trigger, compact_every=compact)
    if args.job == "hot-analysis":
        return hot_analysis.start_hot_analysis(events, args.out, args.checkpoint, trigger=trigger, compact_every=compact or 12)
    raise SystemExit(f"unknown streaming job {args.job!r}")


STREAM_JOBS = [
    "ingest", "collect", "type_counts", "user_counts", "hourly_counts", "daily_counts",
    "recent-lists", "daily-stats", "live-counters", "hot-analysis",
]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clicktrail", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a named job over a tables folder")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    stream = sub.add_parser("stream", help="start a long-running streaming job")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--events", required=True, help="folder the input files arrive in")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--trigger", default="5 minutes", help="processing-time trigger interval")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    stream.add_argument("--compact-every", type=int, default=None, help="fold sink updates every n batches")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(named_jobs()))
        return 0
    spark = build_session(master=None, app_name=f"clicktrail-{args.job}", shuffle_partitions=None)
    if args.command == "run":
        job = named_jobs().get(args.job)
        if job is None:
            raise SystemExit(f"unknown job {args.job!r}; see 'list'")
        result = job(spark, args.tables)
        if args.show or not args.out:
            result.show(args.show or 20, truncate=False)
        else:
            result.write.mode("error").parquet(args.out)
        return 0
    query = _start_stream(spark, args)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
