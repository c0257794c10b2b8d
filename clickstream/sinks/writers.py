"""Writers for result tables and text reports.

Every writer replaces what its target held before (``mode("overwrite")``), so
re-running a job after a stop leaves exactly one copy of each output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, replacing the folder's content.

    With ``partition_by`` the whole table is still replaced (static overwrite),
    whatever the session's partition overwrite mode.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_sink(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the rows read back from it."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_text_reports(reports: DataFrame, out_dir: str, names: list[str] | None = None) -> None:
    """Write each ``(report, line)`` row as ``out_dir/<report>``, a text output of that one line.

    The report rows are a handful of lines, so they are written by one task
    each; a rerun replaces every report.  Pass ``names`` when the report names
    are known, to skip the job that lists them.
    """
    if names is None:
        names = [r["report"] for r in reports.select("report").distinct().collect()]
    for name in names:
        (reports.where(F.col("report") == name).select("line").coalesce(1)
                .write.mode("overwrite").text(f"{out_dir.rstrip('/')}/{name}"))


def read_text_report(spark: SparkSession, out_dir: str, name: str) -> list[str]:
    return [r["value"] for r in spark.read.text(f"{out_dir.rstrip('/')}/{name}").collect()]
