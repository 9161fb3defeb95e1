"""Service analytics jobs over the gateway's request log, raw log lines and scraped metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkline.operators import metrics as M
from inkline.operators import requests as Q
from inkline.session import read_back, work_path
from inkline.sources.gateway_log import ACCESS_COLUMNS, parse_lines
from inkline.sources.tables import RANK_METRIC_SAMPLES, gateway_lines, metric_samples, read_table, request_log


def gateway_log_parse(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse raw gateway lines; write access records and quarantine every other line."""
    out_path = out_path or work_path(spark, "gateway-access")
    # One pass over the lines writes both tables: access records under
    # is_access=true, every other line (kept whole) under is_access=false.
    parsed = parse_lines(gateway_lines(spark, tables_dir))
    parsed.write.mode("overwrite").partitionBy("is_access").parquet(out_path)
    return read_back(parsed, out_path).where("is_access").select(*ACCESS_COLUMNS)


def client_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.client_ips(request_log(spark, tables_dir))


def request_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.enrich(request_log(spark, tables_dir))


def slow_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.slow_requests(request_log(spark, tables_dir))


def rejections_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rejections_by_route(request_log(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.latency_histogram(request_log(spark, tables_dir))


def rolling_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rolling_failure_rate(request_log(spark, tables_dir))


def over_quota_clients(spark: SparkSession, tables_dir: str, quotas: dict | None = None) -> DataFrame:
    return Q.over_quota_clients(request_log(spark, tables_dir), quotas)


def counter_rate(
    spark: SparkSession,
    tables_dir: str,
    metric: str = M.REQUESTS_COUNT,
    matchers: dict | None = None,
    range_s: int = 60,
    by: tuple[str, ...] = ("instance",),
) -> DataFrame:
    """Per-second counter rate summed by labels; by default requests per gateway instance over 1 minute."""
    samples = metric_samples(spark, tables_dir)
    return M.counter_rate(samples, metric, matchers, range_s, by, M.grid_of(samples))


def error_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = metric_samples(spark, tables_dir)
    return M.error_ratio(samples, M.grid_of(samples))


def latency_quantile(spark: SparkSession, tables_dir: str, q: float = 0.95) -> DataFrame:
    samples = metric_samples(spark, tables_dir)
    return M.histogram_quantile(samples, q, "/search.*", M.grid_of(samples))


def rank_latency_quantile(spark: SparkSession, tables_dir: str, q: float = 0.95) -> DataFrame:
    """Latency quantile of ranking reads at every evaluation time, from the ranking service's histogram."""
    samples = read_table(spark, tables_dir, RANK_METRIC_SAMPLES)
    return M.histogram_quantile(samples, q, "/rank/top.*", M.grid_of(samples))


def dashboard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel of the service dashboards over all scraped samples, to keep curves beyond the monitoring's retention."""
    return M.dashboard_panels(metric_samples(spark, tables_dir).unionByName(read_table(spark, tables_dir, RANK_METRIC_SAMPLES)))


def service_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = metric_samples(spark, tables_dir)
    return M.alert_states(samples, M.grid_of(samples)).select("alert", "eval_ts", "value", "state")


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = metric_samples(spark, tables_dir)
    grid = M.grid_of(samples)
    return M.alert_episodes(M.alert_states(samples, grid), grid)


def incident_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the errors of each high-error incident came from, by gateway instance and route, against the time before it."""
    samples = metric_samples(spark, tables_dir)
    grid = M.grid_of(samples)
    return M.incident_sources(samples, M.alert_episodes(M.alert_states(samples, grid), grid), grid)


def slo_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether ranking and search met their latency objectives on each day, and how much of the error budget was used."""
    return Q.latency_objectives(request_log(spark, tables_dir))


# Expected-result SQL (DuckDB, tables as views under their names) for the request-log jobs.

SLO_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, ts::DATE AS day, duration_ms,
         CASE WHEN starts_with(path, '/rank/top') THEN 'rank' WHEN starts_with(path, '/search') THEN 'search' END AS objective
  FROM request_log WHERE duration_ms IS NOT NULL
),
d AS (
  SELECT objective, day, count(*) AS requests, count(*) FILTER (WHERE duration_ms >= CASE objective WHEN 'rank' THEN 200 ELSE 300 END) AS slow,
         list_sort(list(duration_ms))[(count(*) * 19 + 19) // 20] AS p95_ms
  FROM r WHERE objective IS NOT NULL GROUP BY ALL
)
SELECT objective, day, requests, slow, p95_ms, slow * 20 / requests AS budget_used, slow * 20 <= requests AS met FROM d
"""

_ROUTE_SQL = " ".join(
    ["CASE"]
    + [f"WHEN path = '/{r}' OR starts_with(path, '/{r}/') THEN '{r}'" for r in ["ingest", "rank", "catalog", "search", "generator"]]
    + ["END"]
)

GATEWAY_LOG_PARSE_SQL = r"""
WITH p AS (
  SELECT host, logged_at, line,
         ' : gw access rid=(\S+) method=(\S+) path=(\S+) (?:status=([0-9]{3})(?: (.*))?|error=(.*))$' AS re
  FROM gateway_lines
)
SELECT host, logged_at,
       nullif(regexp_extract(line, re, 1), 'null') AS rid,
       regexp_extract(line, re, 2) AS method,
       regexp_extract(line, re, 3) AS path,
       CASE WHEN regexp_extract(line, re, 4) <> '' THEN regexp_extract(line, re, 4)::INTEGER END AS status,
       CASE WHEN regexp_extract(line, re, 4) <> '' THEN regexp_extract(line, re, 5) END AS reason,
       CASE WHEN regexp_extract(line, re, 4) = '' THEN regexp_extract(line, re, 6) END AS error
FROM p WHERE regexp_matches(line, re)
"""

SLOW_REQUESTS_SQL = """
SELECT DISTINCT request_id, ts, instance, method, path, status, duration_ms
FROM request_log WHERE duration_ms > 1000
"""

REJECTIONS_BY_ROUTE_SQL = f"""
SELECT coalesce({_ROUTE_SQL}, 'unknown') AS route, count(*) AS rejected
FROM (SELECT DISTINCT request_id, path FROM request_log WHERE status = 429)
GROUP BY 1
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH r AS (
  SELECT DISTINCT request_id, coalesce({_ROUTE_SQL}, 'unknown') AS route, duration_ms
  FROM request_log WHERE duration_ms IS NOT NULL
),
b AS (SELECT unnest(['10', '50', '100', '200', '500', '1000', '2000', '+Inf']) AS le)
SELECT route, le, count(*) FILTER (WHERE le = '+Inf' OR duration_ms <= le::DOUBLE) AS cnt
FROM r, b GROUP BY route, le
"""

ROLLING_FAILURE_RATE_SQL = f"""
WITH c AS (
  SELECT DISTINCT request_id, instance, {_ROUTE_SQL} AS route, ts,
         CASE WHEN status IS NULL THEN 1 ELSE 0 END AS failed,
         CASE WHEN duration_ms > 2000 THEN 1 ELSE 0 END AS slow
  FROM request_log
),
w AS (
  SELECT request_id, instance, route,
         count(*) OVER win AS calls, avg(failed) OVER win AS failure_rate, avg(slow) OVER win AS slow_rate
  FROM c WHERE route IS NOT NULL
  WINDOW win AS (PARTITION BY instance, route ORDER BY ts, request_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT request_id, instance, route, calls::INTEGER AS calls, failure_rate, slow_rate,
       calls >= 10 AND failure_rate >= 0.5 AS failure_flag, calls >= 10 AND slow_rate >= 0.5 AS slow_flag
FROM w
"""

_HEADER_SQL = "list_filter(map_entries(headers), lambda e: lower(e.key) = '{name}')[1].value"
_TRIM_SQL = r"regexp_replace(split_part({v}, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

CLIENT_IP_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, remote_addr, headers FROM request_log),
h AS (SELECT request_id, remote_addr, headers, {_HEADER_SQL.format(name="x-forwarded-for")} AS xff FROM r)
SELECT request_id,
       CASE WHEN xff IS NOT NULL AND NOT regexp_full_match(xff, '\\s*') THEN {_TRIM_SQL.format(v="xff")}
            ELSE coalesce(remote_addr, 'unknown') END AS gateway_client,
       coalesce(
         {", ".join(
             "CASE WHEN length(" + _HEADER_SQL.format(name=n.lower()) + ") > 0 AND lower("
             + _HEADER_SQL.format(name=n.lower()) + ") <> 'unknown' THEN "
             + _TRIM_SQL.format(v=_HEADER_SQL.format(name=n.lower())) + " END"
             for n in ["X-Forwarded-For", "X-Real-IP", "Proxy-Client-IP", "WL-Proxy-Client-IP", "HTTP_X_FORWARDED_FOR",
                       "HTTP_X_FORWARDED", "HTTP_X_CLUSTER_CLIENT_IP", "HTTP_CLIENT_IP", "HTTP_FORWARDED_FOR",
                       "HTTP_FORWARDED", "HTTP_VIA", "REMOTE_ADDR"]
         )},
         remote_addr) AS ingest_client
FROM h
"""


def rejection_rate_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate-limit rejections per second by route over 1 minute, as the overview dashboard charts them."""
    samples = metric_samples(spark, tables_dir)
    return M.counter_rate(samples, M.RATELIMIT_REJECTED, None, 60, ("route",), M.grid_of(samples))


def search_request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests per second by instance over 1 minute, as the search dashboard charts them."""
    samples = metric_samples(spark, tables_dir)
    return M.counter_rate(samples, M.REQUESTS_COUNT, {"uri": ("=~", "/search.*")}, 60, ("instance",), M.grid_of(samples))

OVER_QUOTA_CLIENTS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, ts, path, remote_addr, headers FROM request_log),
c AS (
  SELECT {_ROUTE_SQL} AS route,
         CASE WHEN {_HEADER_SQL.format(name="x-forwarded-for")} IS NOT NULL
                   AND NOT regexp_full_match({_HEADER_SQL.format(name="x-forwarded-for")}, '\\s*')
              THEN {_TRIM_SQL.format(v=_HEADER_SQL.format(name="x-forwarded-for"))}
              ELSE coalesce(remote_addr, 'unknown') END AS client,
         date_trunc('second', ts) AS second
  FROM r
),
q AS (SELECT * FROM (VALUES ('ingest', 200, 400), ('rank', 300, 600), ('catalog', 100, 200),
                            ('search', 200, 400), ('generator', 10, 20)) q(route, rate, burst))
SELECT c.route, c.client, c.second, count(*) AS requests, count(*) > q.burst AS over_burst
FROM c JOIN q USING (route)
GROUP BY c.route, c.client, c.second, q.rate, q.burst
HAVING count(*) > q.rate
"""
