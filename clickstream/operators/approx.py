"""Approximate figures that stay cheap at any scale.

* distinct clients per hour with HyperLogLog++ (``approx_count_distinct``);
* duration quantiles with Spark's Greenwald-Khanna summaries
  (``percentile_approx``), which return values from the data;
* heavy-hitter URLs: per-URL counts aggregated map-side, then the URLs above
  a share of all requests.  The counts are exact, which meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.operators.load import HOUR_US, utc_floor

#: Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_clients_per_hour(hits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return hits.groupBy(utc_floor(F.col("ts"), HOUR_US).alias("hour")).agg(
        F.approx_count_distinct("client", rsd).cast("double").alias("clients_estimate"))


def approx_duration_quantiles(durations: DataFrame, quantiles=QUANTILES,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile of ``duration_us / 1e6`` (null when there are no durations)."""
    spark = durations.sparkSession
    values = durations.agg(F.percentile_approx(F.col("duration_us") / 1_000_000, list(quantiles), accuracy).alias("_q"))
    qs = spark.createDataFrame([(i, float(q)) for i, q in enumerate(quantiles)], "_i int, quantile double")
    return (F.broadcast(qs).crossJoin(values)
             .select("quantile", F.get(F.col("_q"), F.col("_i")).alias("duration_s")))


def heavy_hitter_urls(hits: DataFrame, share: float = 0.01) -> DataFrame:
    """URLs with at least ``share`` of all hits, with their counts."""
    per_url = hits.groupBy("uri").agg(F.count(F.lit(1)).alias("hits_estimate"))
    total = hits.agg(F.count(F.lit(1)).alias("_total"))
    return (per_url.crossJoin(F.broadcast(total))
                   .where(F.col("hits_estimate") >= F.lit(share) * F.col("_total"))
                   .select("uri", "hits_estimate"))
