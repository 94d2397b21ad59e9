"""Command line: run one query over a folder of feed tables.

    python -m tripmart list
    python -m tripmart run monthly_revenue /data/trips --show 20
    python -m tripmart run trip_facts /data/trips --out /warehouse/trip_facts
    python -m tripmart stream clean /landing /warehouse/stream --checkpoint /checkpoints/clean

``--out`` writes the result as Parquet (replacing the folder); otherwise rows are shown.
The session is taken from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripmart.catalog import QUERIES
from tripmart.streaming import jobs

FLEETS = ("yellow", "green", "fhv", "fhvhv")

# Stream jobs by name: (spark, landing, out, checkpoint) -> None.
STREAM_JOBS = {
    "raw_ingest": lambda spark, landing, out, ckpt: jobs.run_raw_ingest(spark, landing, out, ckpt),
    "clean": lambda spark, landing, out, ckpt: jobs.CleanStream(out).run(spark, landing, ckpt, FLEETS),
    "zone_windows": lambda spark, landing, out, ckpt: jobs.ZoneWindowStream(out).run(
        spark, landing, ckpt, ("yellow", "green", "fhvhv")
    ),
    "hourly_watermark": lambda spark, landing, out, ckpt: jobs.run_hourly_counts_watermark(spark, landing, out, ckpt),
    "dedup_watermark": lambda spark, landing, out, ckpt: jobs.run_dedup_within_watermark(spark, landing, out, ckpt),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("data_dir", help="folder holding the feed tables")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    stream = sub.add_parser("stream", help="process the files landed so far with a stream job")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("landing", help="landing folder holding <fleet>/<monthly file>")
    stream.add_argument("out", help="folder of the job's tables")
    stream.add_argument("--checkpoint", required=True, help="progress folder; reuse it to resume")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.command == "stream":
        spark = SparkSession.builder.appName(f"tripmart-stream-{args.job}").getOrCreate()
        STREAM_JOBS[args.job](spark, args.landing, args.out, args.checkpoint)
        return 0
    spark = SparkSession.builder.appName(f"tripmart-{args.query}").getOrCreate()
    df = QUERIES[args.query](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
