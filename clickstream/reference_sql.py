"""DuckDB SQL that states what the main jobs return.

Each constant is a complete query over views named after the tables
(``lb_access_log``, ``lb_log_files``, ``page_hits``, ``events``).  The tests
run them with DuckDB next to the Spark jobs and compare the results.  They
are written for clarity, not speed: anchored sessions, for instance, are found
by a recursive query that adds one session per client per step.
"""

from __future__ import annotations

# Positions once, tokens, and the four validity rules.
PARSED_LINES = r"""
lines AS (
  SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line FROM lb_access_log
), tok AS (
  SELECT log_file, line_no, line,
         regexp_split_to_array(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') AS t
  FROM lines
), timed AS (
  SELECT *, substr(t[1], 1, 25) AS p,
         CASE WHEN regexp_full_match(substr(t[1], 1, 25), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{5}')
              THEN try_strptime(substr(t[1], 1, 19), '%Y-%m-%dT%H:%M:%S')
                   + to_microseconds(CAST(substr(t[1], 21, 5) AS BIGINT) * 10) END AS naive_ts
  FROM tok
), parsed AS (
  SELECT log_file, line_no, line,
         CASE WHEN len(t) < 13 THEN 'too_few_tokens'
              WHEN naive_ts IS NULL THEN 'bad_timestamp'
              WHEN substr(t[1], 27, 1) <> 'Z' THEN 'bad_zone'
              WHEN NOT regexp_full_match(t[3], '[^:]*:[^:]+:*') THEN 'bad_client' END AS reject_reason,
         split_part(t[3], ':', 1) AS client, timezone('UTC', naive_ts) AS ts, t[13] AS uri
  FROM timed
), kept AS (
  SELECT log_file, line_no, client, ts, uri FROM parsed WHERE reject_reason IS NULL
)"""

LOG_INGEST_SQL = "WITH" + PARSED_LINES + "\nSELECT log_file, line_no, client, ts, uri FROM kept"

MALFORMED_LINE_FILTER_SQL = ("WITH" + PARSED_LINES +
                             "\nSELECT log_file, line_no, line, reject_reason FROM parsed WHERE reject_reason IS NOT NULL")

REJECT_REASON_COUNTS_SQL = "WITH" + PARSED_LINES + """
, outcomes(outcome) AS (VALUES ('kept'), ('too_few_tokens'), ('bad_timestamp'), ('bad_zone'), ('bad_client'))
SELECT o.outcome, count(p.line_no)::BIGINT AS lines
FROM outcomes o LEFT JOIN parsed p ON coalesce(p.reject_reason, 'kept') = o.outcome
GROUP BY o.outcome"""

REQUESTS_PER_MINUTE_SQL = "WITH" + PARSED_LINES + """
SELECT date_trunc('minute', ts) AS minute, count(*)::BIGINT AS requests, count(DISTINCT client)::BIGINT AS clients
FROM kept GROUP BY 1"""

REQUESTS_PER_SECOND_SQL = "WITH" + PARSED_LINES + """
SELECT date_trunc('second', ts) AS second, count(*)::BIGINT AS requests FROM kept GROUP BY 1"""

URL_HIT_COUNTS_SQL = "WITH" + PARSED_LINES + """
SELECT uri, count(*)::BIGINT AS hits, count(DISTINCT client)::BIGINT AS clients FROM kept GROUP BY uri"""

CLIENT_FIRST_LAST_SEEN_SQL = "WITH" + PARSED_LINES + """
SELECT client, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS hits FROM kept GROUP BY client"""

HOT_CLIENTS_SQL = "WITH" + PARSED_LINES + """
, per AS (SELECT client, count(*)::BIGINT AS hits FROM kept GROUP BY client)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, client) AS INTEGER) AS rank, client, hits,
       hits / (SELECT count(*) FROM kept)::DOUBLE AS share
FROM per ORDER BY rank LIMIT 20"""

TOP_URLS_SQL = "WITH" + PARSED_LINES + """
, per AS (SELECT uri, count(*)::BIGINT AS hits FROM kept GROUP BY uri)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, uri) AS INTEGER) AS rank, uri, hits
FROM per ORDER BY rank LIMIT 20"""

# Anchored sessions of the exported hits, W = 900 s, by recursion.
ANCHORED_APP_SESSIONS = """
hits AS (
  SELECT client, ts, uri, epoch_us(ts) AS t FROM page_hits
  WHERE client IS NOT NULL AND ts IS NOT NULL AND uri IS NOT NULL
), starts(client, s) AS (
  SELECT client, min(t) FROM hits GROUP BY client
  UNION ALL
  SELECT a.client, min(h.t) FROM starts a JOIN hits h ON h.client = a.client AND h.t > a.s + 900000000
  GROUP BY a.client
), sessioned AS (
  SELECT h.client, h.ts, h.uri, h.t, a.s FROM hits h JOIN starts a ON h.client = a.client AND h.t BETWEEN a.s AND a.s + 900000000
), per_uri AS (
  SELECT client, s, uri, count(*) AS n, max(t) AS last_t FROM sessioned GROUP BY ALL
), facts AS (
  SELECT client, timezone('UTC', make_timestamp(s)) AS session_start, timezone('UTC', make_timestamp(max(last_t))) AS session_end,
         sum(n)::BIGINT AS hit_count, (max(last_t) - s)::BIGINT AS duration_us,
         count(*) FILTER (WHERE n = 1)::BIGINT AS once_only_urls, count(*)::BIGINT AS distinct_urls
  FROM per_uri GROUP BY client, s
)"""

SESSIONIZE_SQL = ("WITH RECURSIVE" + ANCHORED_APP_SESSIONS +
                  "\nSELECT client, ts, uri, timezone('UTC', make_timestamp(s)) AS session_start FROM sessioned")

SESSION_TABLE_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT client, session_start, session_end, hit_count, duration_us, once_only_urls, distinct_urls FROM facts"""

SESSION_HIT_COUNTS_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT client, session_start, hit_count FROM facts"""

SESSION_COUNTS_LISTING_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT row_number() OVER (ORDER BY client, session_start) AS row_no, client, session_start, hit_count FROM facts"""

SESSION_CONVERSION_FUNNEL_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
, pages AS (
  SELECT client, s, t, uri, lower(rtrim(regexp_extract(uri, '^[^?#]*'), '/')) AS path FROM sessioned
), per_session AS (
  SELECT client, s, arg_min(uri, (t, uri)) AS uri, bool_or(path = '/shop/cart') AS cart, bool_or(path = '/shop/checkout') AS checkout
  FROM pages GROUP BY client, s
)
SELECT uri, count(*) AS sessions, count(*) FILTER (cart) AS cart_sessions, count(*) FILTER (checkout) AS checkout_sessions,
       count(*) FILTER (cart AND checkout) AS both_sessions
FROM per_session GROUP BY uri"""

SESSION_DURATIONS_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT client, session_start, hit_count, duration_us FROM facts WHERE hit_count >= 2"""

SESSION_UNIQUE_URLS_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT client, session_start, once_only_urls FROM facts"""

DISTINCT_URLS_PER_SESSION_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT client, session_start, distinct_urls FROM facts"""

UNIQUE_URL_SUMMARY_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT coalesce(sum(once_only_urls), 0)::BIGINT AS once_only_urls, count(*)::BIGINT AS sessions,
       CASE WHEN count(*) > 0 THEN sum(once_only_urls) / count(*)::DOUBLE END AS avg_unique_per_session
FROM facts"""

DISTINCT_URL_SUMMARY_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT coalesce(sum(distinct_urls), 0)::BIGINT AS distinct_urls, count(*)::BIGINT AS sessions,
       CASE WHEN count(*) > 0 THEN sum(distinct_urls) / count(*)::DOUBLE END AS avg_distinct_per_session
FROM facts"""

AVG_SESSION_TIME_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT count(*)::BIGINT AS multi_hit_sessions, coalesce(sum(hit_count), 0)::BIGINT AS hits,
       coalesce(sum(duration_us), 0)::BIGINT AS total_duration_us,
       CASE WHEN count(*) > 0 THEN sum(duration_us) / sum(hit_count)::DOUBLE / 1e6 END AS seconds_per_hit
FROM facts WHERE hit_count >= 2"""

MEAN_SESSION_DURATION_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT count(*)::BIGINT AS multi_hit_sessions,
       CASE WHEN count(*) > 0 THEN sum(duration_us) / count(*)::DOUBLE / 1e6 END AS mean_duration_s
FROM facts WHERE hit_count >= 2"""

CLIENT_ENGAGEMENT_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT client, count(*)::BIGINT AS session_count, sum(duration_us)::BIGINT AS total_duration_us,
       sum(duration_us) / count(*)::DOUBLE / 1e6 AS avg_duration_s
FROM facts WHERE hit_count >= 2 GROUP BY client"""

ENGAGED_CLIENTS_RANKED_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
, eng AS (
  SELECT client, count(*)::BIGINT AS session_count, sum(duration_us)::BIGINT AS total_duration_us
  FROM facts WHERE hit_count >= 2 GROUP BY client
)
SELECT CAST(row_number() OVER (ORDER BY total_duration_us::HUGEINT * 1000000000 // session_count DESC,
                                        client) AS INTEGER) AS rank,
       client, session_count, total_duration_us, total_duration_us / session_count::DOUBLE / 1e6 AS avg_duration_s
FROM eng"""

TOP_N_SQL = ("SELECT rank, client, avg_duration_s FROM (" + ENGAGED_CLIENTS_RANKED_SQL +
             ") WHERE rank <= 20")

LONGEST_SESSION_PER_CLIENT_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT client, max(duration_us)::BIGINT AS max_duration_us, arg_min(session_start, (-duration_us, session_start)) AS longest_session_start
FROM facts WHERE hit_count >= 2 GROUP BY client"""

SESSION_SIZE_HISTOGRAM_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT hit_count, count(*)::BIGINT AS sessions FROM facts GROUP BY hit_count"""

SESSION_DURATION_HISTOGRAM_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT (60 * (duration_us // 60000000))::BIGINT AS bucket_start_s, count(*)::BIGINT AS sessions
FROM facts WHERE hit_count >= 2 GROUP BY 1"""

HOURLY_SESSION_STARTS_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT date_trunc('hour', session_start) AS hour, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE hit_count >= 2)::BIGINT AS multi_hit_sessions, sum(hit_count)::BIGINT AS hits
FROM facts GROUP BY 1"""

SESSION_ENTRY_PAGES_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
, entry AS (SELECT client, s, arg_min(uri, (t, uri)) AS uri FROM sessioned GROUP BY client, s)
SELECT uri, count(*)::BIGINT AS sessions FROM entry GROUP BY uri"""

SESSION_EXIT_PAGES_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
, exit AS (SELECT client, s, arg_min(uri, (-t, uri)) AS uri FROM sessioned GROUP BY client, s)
SELECT uri, count(*)::BIGINT AS sessions FROM exit GROUP BY uri"""

URL_TRANSITIONS_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
, ordered AS (
  SELECT uri AS from_uri, lead(uri) OVER (PARTITION BY client, s ORDER BY t, uri) AS to_uri FROM sessioned
)
SELECT from_uri, to_uri, count(*)::BIGINT AS transitions FROM ordered WHERE to_uri IS NOT NULL GROUP BY ALL"""

GAP_SESSIONIZE_SQL = """
WITH hits AS (
  SELECT client, uri, epoch_us(ts) AS t FROM page_hits
  WHERE client IS NOT NULL AND ts IS NOT NULL AND uri IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY client ORDER BY t) <= 900000000 THEN 0 ELSE 1 END AS new_session FROM hits
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY client ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
), per_uri AS (
  SELECT client, sid, uri, count(*) AS n, min(t) AS first_t, max(t) AS last_t FROM numbered GROUP BY ALL
)
SELECT client, timezone('UTC', make_timestamp(min(first_t))) AS session_start,
       timezone('UTC', make_timestamp(max(last_t))) AS session_end, sum(n)::BIGINT AS hit_count,
       count(*) FILTER (WHERE n = 1)::BIGINT AS once_only_urls
FROM per_uri GROUP BY client, sid"""

EVENTS_TRAFFIC_REPORT_SQL = """
WITH RECURSIVE hits AS (
  SELECT CAST(user_id AS VARCHAR) AS client, event_type AS uri, epoch_us(ts) AS t FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), starts(client, s) AS (
  SELECT client, min(t) FROM hits GROUP BY client
  UNION ALL
  SELECT a.client, min(h.t) FROM starts a JOIN hits h ON h.client = a.client AND h.t > a.s + 86400000000
  GROUP BY a.client
), per_uri AS (
  SELECT h.client, a.s, h.uri, count(*) AS n, max(h.t) AS last_t
  FROM hits h JOIN starts a ON h.client = a.client AND h.t BETWEEN a.s AND a.s + 86400000000 GROUP BY ALL
), facts AS (
  SELECT client, s, sum(n) AS hit_count, max(last_t) - s AS duration_us, count(*) FILTER (WHERE n = 1) AS once_only
  FROM per_uri GROUP BY client, s
)
SELECT count(*)::BIGINT AS sessions, sum(once_only)::BIGINT AS once_only_urls,
       sum(once_only) / count(*)::DOUBLE AS avg_unique_per_session,
       count(*) FILTER (WHERE hit_count >= 2)::BIGINT AS multi_hit_sessions,
       coalesce(sum(hit_count) FILTER (WHERE hit_count >= 2), 0)::BIGINT AS hits_in_multi_hit_sessions,
       coalesce(sum(duration_us) FILTER (WHERE hit_count >= 2), 0)::BIGINT AS total_duration_us,
       sum(duration_us) FILTER (WHERE hit_count >= 2) / sum(hit_count) FILTER (WHERE hit_count >= 2)::DOUBLE / 1e6 AS seconds_per_hit,
       count(DISTINCT client) FILTER (WHERE hit_count >= 2)::BIGINT AS engaged_clients
FROM facts"""

LOG_FILE_COMPLETENESS_SQL = """
WITH d AS (
  SELECT log_file, count(*)::BIGINT AS deliveries, min(delivered_at) AS first_delivered_at,
         arg_min(line_count, (delivered_at, delivery_id)) FILTER (WHERE line_count IS NOT NULL) AS reported_lines
  FROM lb_log_files GROUP BY log_file
), p AS (SELECT log_file, count(DISTINCT line_no)::BIGINT AS lines_present FROM lb_access_log GROUP BY log_file)
SELECT coalesce(d.log_file, p.log_file) AS log_file, coalesce(deliveries, 0)::BIGINT AS deliveries, first_delivered_at,
       CAST(reported_lines AS INTEGER) AS reported_lines, coalesce(lines_present, 0)::BIGINT AS lines_present,
       CASE WHEN coalesce(deliveries, 0) = 0 THEN 'no_manifest' WHEN coalesce(lines_present, 0) = 0 THEN 'no_lines'
            WHEN reported_lines IS NULL THEN 'unreported' WHEN lines_present < reported_lines THEN 'short'
            WHEN lines_present > reported_lines THEN 'over' ELSE 'complete' END AS status
FROM d FULL OUTER JOIN p ON d.log_file = p.log_file"""

LATE_FILE_DELIVERIES_SQL = """
SELECT delivery_id, log_file, interval_end, delivered_at,
       (epoch_us(delivered_at) - epoch_us(interval_end)) / 1e6 AS delay_s,
       row_number() OVER (PARTITION BY log_file ORDER BY delivered_at, delivery_id) > 1 AS redelivery
FROM lb_log_files QUALIFY delay_s > 3600"""

REPEATED_LOG_LINES_SQL = """
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line FROM lb_access_log)
SELECT line, count(*)::BIGINT AS positions, count(DISTINCT log_file)::BIGINT AS files
FROM lines GROUP BY line HAVING count(*) >= 2"""

PAGE_HITS_QUARANTINE_SQL = """
SELECT hit_id, received_at,
       CASE WHEN client IS NULL THEN 'null_client' WHEN ts IS NULL THEN 'null_ts' ELSE 'null_uri' END AS reason
FROM page_hits WHERE client IS NULL OR ts IS NULL OR uri IS NULL"""

DEDUP_PAGE_HITS_SQL = """
SELECT DISTINCT ON (hit_id) hit_id, client, ts, uri, received_at, user_agent
FROM page_hits ORDER BY hit_id, received_at"""

HIT_LATENESS_PROFILE_SQL = """
SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS hits,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 300000000)::BIGINT AS late_hits,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_lateness_s
FROM page_hits WHERE ts IS NOT NULL GROUP BY 1"""

CLIENT_SPELLING_VARIANTS_SQL = """
WITH c AS (
  SELECT client, regexp_replace(trim(client, ' '), '^(?i)::ffff:', '') AS canonical FROM page_hits WHERE client IS NOT NULL
)
SELECT canonical, count(DISTINCT client)::BIGINT AS spellings, count(*)::BIGINT AS rows
FROM c GROUP BY canonical HAVING count(DISTINCT client) >= 2"""

SOURCE_RECONCILIATION_HOURLY_SQL = "WITH" + PARSED_LINES + """
, l AS (SELECT date_trunc('hour', ts) AS hour, count(*) AS n FROM kept GROUP BY 1),
a AS (SELECT date_trunc('hour', ts) AS hour, count(*) AS n FROM page_hits
      WHERE client IS NOT NULL AND ts IS NOT NULL AND uri IS NOT NULL GROUP BY 1)
SELECT coalesce(l.hour, a.hour) AS hour, coalesce(l.n, 0)::BIGINT AS log_hits, coalesce(a.n, 0)::BIGINT AS app_hits
FROM l FULL OUTER JOIN a ON l.hour = a.hour"""

LATE_LOG_LINES_SQL = "WITH" + PARSED_LINES + """
, m AS (SELECT log_file, min(interval_start) AS interval_start FROM lb_log_files GROUP BY log_file)
SELECT k.log_file, k.line_no, k.ts, m.interval_start, (epoch_us(m.interval_start) - epoch_us(k.ts))::BIGINT AS lateness_us
FROM kept k JOIN m ON k.log_file = m.log_file WHERE k.ts < m.interval_start"""

STATUS_CODE_COUNTS_SQL = "WITH" + PARSED_LINES + """
, k AS (SELECT p.ts, t[8] AS lb, t[9] AS backend FROM parsed p JOIN tok USING (log_file, line_no)
        WHERE p.reject_reason IS NULL)
SELECT date_trunc('hour', ts) AS hour, CAST(TRY_CAST(lb AS INTEGER) // 100 AS VARCHAR) || 'xx' AS status_class,
       count(*)::BIGINT AS requests, count(*) FILTER (WHERE TRY_CAST(backend AS INTEGER) IS NULL)::BIGINT AS no_backend_response
FROM k GROUP BY ALL"""

STREAMING_SESSIONS_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT client, session_start, session_end, hit_count, duration_us, once_only_urls FROM facts"""

INCREMENTAL_LOG_INGEST_SQL = "WITH" + PARSED_LINES + """
, first_delivery AS (
  SELECT log_file, arg_min(delivery_id, (delivered_at, delivery_id)) AS delivery_id FROM lb_log_files GROUP BY log_file
)
SELECT k.log_file, k.line_no, k.client, k.ts, k.uri, f.delivery_id FROM kept k JOIN first_delivery f USING (log_file)"""

CONCURRENT_SESSIONS_PER_MINUTE_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
, minutes AS (
  SELECT unnest(generate_series(date_trunc('minute', session_start), date_trunc('minute', session_end),
                                INTERVAL 1 MINUTE)) AS minute
  FROM facts
)
SELECT minute, count(*)::BIGINT AS active_sessions FROM minutes GROUP BY minute"""

ENTRY_PAGE_BOUNCE_RATE_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
, entry AS (SELECT client, s, arg_min(uri, (t, uri)) AS uri, count(*) AS n FROM sessioned GROUP BY client, s)
SELECT uri, count(*)::BIGINT AS sessions, count(*) FILTER (WHERE n = 1)::BIGINT AS bounces,
       count(*) FILTER (WHERE n = 1) / count(*)::DOUBLE AS bounce_rate
FROM entry GROUP BY uri"""

CLIENT_SESSION_PROFILE_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
SELECT client, sum(hit_count)::BIGINT AS hits, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE hit_count >= 2)::BIGINT AS multi_hit_sessions,
       sum(once_only_urls)::BIGINT AS once_only_urls, min(session_start) AS first_ts, max(session_end) AS last_ts,
       max(duration_us) FILTER (WHERE hit_count >= 2)::BIGINT AS max_duration_us,
       sum(duration_us) FILTER (WHERE hit_count >= 2)
         / nullif(count(*) FILTER (WHERE hit_count >= 2), 0)::DOUBLE / 1e6 AS avg_duration_s
FROM facts GROUP BY client"""

LONGEST_SESSIONS_RANKED_SQL = "WITH RECURSIVE" + ANCHORED_APP_SESSIONS + """
, per AS (SELECT client, max(duration_us) AS m FROM facts WHERE hit_count >= 2 GROUP BY client)
SELECT CAST(row_number() OVER (ORDER BY m DESC, client) AS INTEGER) AS rank, client, m / 1e6 AS max_duration_s
FROM per ORDER BY rank LIMIT 20"""

PEAK_LOAD_MINUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, minute) AS INTEGER) AS rank, minute, requests
FROM (""" + REQUESTS_PER_MINUTE_SQL + """) ORDER BY rank LIMIT 10"""

GAP_TRAFFIC_REPORT_SQL = """
WITH g AS (""" + GAP_SESSIONIZE_SQL + """)
SELECT count(*)::BIGINT AS sessions, coalesce(sum(once_only_urls), 0)::BIGINT AS once_only_urls,
       sum(once_only_urls) / nullif(count(*), 0)::DOUBLE AS avg_unique_per_session,
       count(*) FILTER (WHERE hit_count >= 2)::BIGINT AS multi_hit_sessions,
       sum(epoch_us(session_end) - epoch_us(session_start)) FILTER (WHERE hit_count >= 2)
         / nullif(sum(hit_count) FILTER (WHERE hit_count >= 2), 0)::DOUBLE / 1e6 AS seconds_per_hit,
       sum(epoch_us(session_end) - epoch_us(session_start)) FILTER (WHERE hit_count >= 2)
         / nullif(count(*) FILTER (WHERE hit_count >= 2), 0)::DOUBLE / 1e6 AS mean_duration_s
FROM g"""

DEDUPLICATED_TRAFFIC_FIGURES_SQL = """
WITH RECURSIVE firsts AS (
  SELECT DISTINCT ON (hit_id) client, ts, uri FROM page_hits ORDER BY hit_id, received_at
), hits AS (
  SELECT client, ts, uri, epoch_us(ts) AS t FROM firsts WHERE client IS NOT NULL AND ts IS NOT NULL AND uri IS NOT NULL
), starts(client, s) AS (
  SELECT client, min(t) FROM hits GROUP BY client
  UNION ALL
  SELECT a.client, min(h.t) FROM starts a JOIN hits h ON h.client = a.client AND h.t > a.s + 900000000
  GROUP BY a.client
), per_uri AS (
  SELECT h.client, a.s, h.uri, count(*) AS n, max(h.t) AS last_t
  FROM hits h JOIN starts a ON h.client = a.client AND h.t BETWEEN a.s AND a.s + 900000000 GROUP BY ALL
), facts AS (
  SELECT client, s, sum(n) AS hit_count, max(last_t) - s AS duration_us, count(*) FILTER (WHERE n = 1) AS once_only
  FROM per_uri GROUP BY client, s
)
SELECT count(*)::BIGINT AS sessions, coalesce(sum(once_only), 0)::BIGINT AS once_only_urls,
       sum(once_only) / nullif(count(*), 0)::DOUBLE AS avg_unique_per_session,
       count(*) FILTER (WHERE hit_count >= 2)::BIGINT AS multi_hit_sessions,
       sum(duration_us) FILTER (WHERE hit_count >= 2)
         / nullif(sum(hit_count) FILTER (WHERE hit_count >= 2), 0)::DOUBLE / 1e6 AS seconds_per_hit
FROM facts"""

#: Query name -> reference SQL.
BY_QUERY = {
    "log_ingest": LOG_INGEST_SQL,
    "malformed_line_filter": MALFORMED_LINE_FILTER_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "requests_per_minute": REQUESTS_PER_MINUTE_SQL,
    "requests_per_second": REQUESTS_PER_SECOND_SQL,
    "url_hit_counts": URL_HIT_COUNTS_SQL,
    "client_first_last_seen": CLIENT_FIRST_LAST_SEEN_SQL,
    "hot_clients": HOT_CLIENTS_SQL,
    "top_urls": TOP_URLS_SQL,
    "sessionize": SESSIONIZE_SQL,
    "session_table": SESSION_TABLE_SQL,
    "session_hit_counts": SESSION_HIT_COUNTS_SQL,
    "parquet_sink": SESSION_HIT_COUNTS_SQL,
    "session_counts_listing": SESSION_COUNTS_LISTING_SQL,
    "session_conversion_funnel": SESSION_CONVERSION_FUNNEL_SQL,
    "session_durations": SESSION_DURATIONS_SQL,
    "session_unique_urls": SESSION_UNIQUE_URLS_SQL,
    "distinct_urls_per_session": DISTINCT_URLS_PER_SESSION_SQL,
    "unique_url_summary": UNIQUE_URL_SUMMARY_SQL,
    "distinct_url_summary": DISTINCT_URL_SUMMARY_SQL,
    "avg_session_time": AVG_SESSION_TIME_SQL,
    "mean_session_duration": MEAN_SESSION_DURATION_SQL,
    "client_engagement": CLIENT_ENGAGEMENT_SQL,
    "engaged_clients_ranked": ENGAGED_CLIENTS_RANKED_SQL,
    "top_n": TOP_N_SQL,
    "longest_session_per_client": LONGEST_SESSION_PER_CLIENT_SQL,
    "session_size_histogram": SESSION_SIZE_HISTOGRAM_SQL,
    "session_duration_histogram": SESSION_DURATION_HISTOGRAM_SQL,
    "hourly_session_starts": HOURLY_SESSION_STARTS_SQL,
    "session_entry_pages": SESSION_ENTRY_PAGES_SQL,
    "session_exit_pages": SESSION_EXIT_PAGES_SQL,
    "url_transitions": URL_TRANSITIONS_SQL,
    "gap_sessionize": GAP_SESSIONIZE_SQL,
    "events_traffic_report": EVENTS_TRAFFIC_REPORT_SQL,
    "log_file_completeness": LOG_FILE_COMPLETENESS_SQL,
    "late_file_deliveries": LATE_FILE_DELIVERIES_SQL,
    "late_log_lines": LATE_LOG_LINES_SQL,
    "repeated_log_lines": REPEATED_LOG_LINES_SQL,
    "page_hits_quarantine": PAGE_HITS_QUARANTINE_SQL,
    "dedup_page_hits": DEDUP_PAGE_HITS_SQL,
    "hit_lateness_profile": HIT_LATENESS_PROFILE_SQL,
    "client_spelling_variants": CLIENT_SPELLING_VARIANTS_SQL,
    "source_reconciliation_hourly": SOURCE_RECONCILIATION_HOURLY_SQL,
    "status_code_counts": STATUS_CODE_COUNTS_SQL,
    "session_table_upsert": SESSION_TABLE_SQL,
    "streaming_sessionize": STREAMING_SESSIONS_SQL,
    "streaming_gap_sessions": GAP_SESSIONIZE_SQL,
    "streaming_log_ingest": LOG_INGEST_SQL,
    "streaming_requests_per_minute": REQUESTS_PER_MINUTE_SQL,
    "incremental_log_ingest": INCREMENTAL_LOG_INGEST_SQL,
    "concurrent_sessions_per_minute": CONCURRENT_SESSIONS_PER_MINUTE_SQL,
    "entry_page_bounce_rate": ENTRY_PAGE_BOUNCE_RATE_SQL,
    "client_session_profile": CLIENT_SESSION_PROFILE_SQL,
    "longest_sessions_ranked": LONGEST_SESSIONS_RANKED_SQL,
    "peak_load_minutes": PEAK_LOAD_MINUTES_SQL,
    "gap_traffic_report": GAP_TRAFFIC_REPORT_SQL,
}
