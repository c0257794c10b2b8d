"""What the balancer says about the requests themselves: status codes and
backend latency, per UTC hour, from the kept lines of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.operators.load import HOUR_US, utc_floor

LATENCY_QUANTILES = (0.5, 0.9, 0.99)


def status_code_counts(lines: DataFrame) -> DataFrame:
    """Per UTC hour and balancer status class (2xx .. 5xx): requests and backend failures."""
    klass = F.concat((F.col("lb_status") / 100).cast("int").cast("string"), F.lit("xx"))
    return lines.groupBy(utc_floor(F.col("ts"), HOUR_US).alias("hour"), klass.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("backend_status").isNull()).cast("bigint").alias("no_backend_response"))


def backend_latency_quantiles(lines: DataFrame, quantiles=LATENCY_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour: approximate backend-time quantiles (seconds) over requests that reached a backend."""
    timed = lines.where(F.col("backend_s").isNotNull())
    agg = timed.groupBy(utc_floor(F.col("ts"), HOUR_US).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("backend_s", list(quantiles), accuracy).alias("_q"))
    return agg.select("hour", "requests", *[F.get(F.col("_q"), F.lit(i)).alias(f"p{int(q * 100)}_seconds")
                                            for i, q in enumerate(quantiles)])
