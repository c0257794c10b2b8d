"""The access log as a typed table, and as an export that names no client."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.operators.load import utc_date
from clickstream.reference_sql import PARSED_LINES
from clickstream.sinks.writers import write_parquet

#: Columns of the table beside ``log_file`` and ``line_no``, in order.
ACCESS_COLUMNS = ("ts", "balancer", "client", "client_port", "backend", "request_s", "backend_s", "response_s", "lb_status",
                  "backend_status", "received_bytes", "sent_bytes", "method", "uri", "protocol", "user_agent", "tls_cipher", "tls_version")


def write_access_table(requests: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``requests``, in one folder per UTC date, and return it as read back.

    Rows are gathered by date first, large dates in several parts, so that each date has a few
    large files instead of one from every task.
    """
    dated = requests.withColumn("date", utc_date(F.col("ts"))).hint("rebalance", "date")
    write_parquet(dated, path, ["date"])
    return requests.sparkSession.read.parquet(path).select(requests.columns)


def pseudonym(value: Column, key: bytes) -> Column:
    """A keyed stand-in for a client: equal for equal clients, and untraceable without the key.

    It is an HMAC-SHA256, so trying every address gives nothing away.  The key travels inside
    the function sent to the tasks and stands in no plan, event log or output.  A client never
    has a colon, so that no stand-in can equal one.
    """
    @F.arrow_udf("string")
    def visitor(clients: pa.Array) -> pa.Array:
        coded = clients.dictionary_encode()
        known = [hmac.digest(key, name.encode(), hashlib.sha256).hex() for name in coded.dictionary.to_pylist()]
        return pa.array([f"v:{digest}" for digest in known], pa.string()).take(coded.indices)

    return visitor(value)


def shareable_hits(hits: DataFrame, key: bytes) -> DataFrame:
    """``visitor, ts, page`` for hits ``client, ts, uri``: no address, and no query string or fragment."""
    page = F.regexp_extract("uri", r"^[^?#]*", 0)
    return hits.select(pseudonym(F.col("client"), key).alias("visitor"), "ts", page.alias("page"))


ACCESS_LOG_TABLE_SQL = "WITH" + PARSED_LINES + r"""
, parts AS (
  SELECT p.log_file, p.line_no, p.ts, p.client, p.uri, k.t, string_split(k.line, '"') AS q,
         regexp_split_to_array(regexp_replace(regexp_replace(array_to_string(string_split(k.line, '"')[5:], '"'),
                               '^[ \t\n\v\f\r]+', ''), '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') AS tls
  FROM parsed p JOIN tok k USING (log_file, line_no) WHERE p.reject_reason IS NULL
), fields AS (
  SELECT *, CASE WHEN regexp_full_match(split_part(t[3], ':', 2), '[0-9]+') THEN TRY_CAST(split_part(t[3], ':', 2) AS INTEGER) END AS client_port,
         list_transform(t[5:7], lambda x: CASE WHEN regexp_full_match(x, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(x AS DOUBLE) END) AS seconds,
         list_transform(t[8:9], lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS statuses,
         list_transform(t[10:11], lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS sizes
  FROM parts
)
SELECT log_file, line_no, ts, nullif(nullif(t[2], '-'), '') AS balancer, client, client_port, nullif(nullif(t[4], '-'), '') AS backend,
       seconds[1] AS request_s, seconds[2] AS backend_s, seconds[3] AS response_s, statuses[1] AS lb_status, statuses[2] AS backend_status,
       sizes[1] AS received_bytes, sizes[2] AS sent_bytes, nullif(nullif(regexp_replace(t[12], '^"', ''), '-'), '') AS method, uri,
       nullif(nullif(regexp_replace(t[14], '"$', ''), '-'), '') AS protocol,
       CASE WHEN len(q) >= 5 THEN nullif(nullif(q[4], '-'), '') END AS user_agent,
       nullif(nullif(tls[1], '-'), '') AS tls_cipher, nullif(nullif(tls[2], '-'), '') AS tls_version
FROM fields"""
