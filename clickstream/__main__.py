"""Command line: the traffic report from delivered log files.

    spark-submit --py-files clickstream.zip clickstream/__main__.py report --out OUT [--window SECONDS] PATH ...
    python -m clickstream report --out OUT [--window SECONDS] PATH [PATH ...]

PATHs are log files or folders, plain or gzipped.  Writes ``SessionizedCounts``
and ``EngagedClients`` (Parquet) and ``UniqueUrl`` and ``AvgDuration`` (one-line
text) under OUT, replacing earlier outputs, and prints the headline row.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickstream.plans.traffic import traffic_report_from_logs
from clickstream.runtime import RECOMMENDED_CONF, ensure_checkpoint_dir


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickstream")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="sessionize log files and write the four traffic outputs")
    report.add_argument("paths", nargs="+", help="log files or folders, plain or gzipped")
    report.add_argument("--window", type=int, default=900, help="session window in whole seconds (default 900)")
    report.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)
    if args.window < 0:
        parser.error("--window must be at least 0 seconds")
    builder = SparkSession.builder.appName("clickstream-report")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    row = traffic_report_from_logs(spark, args.paths, args.window, args.out).first()
    for key, value in row.asDict().items():
        print(f"{key}: {value}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
