import datetime as dt

from pyspark.sql import functions as F

from inkline.operators import requests as Q
from inkline.sources.gateway_log import access_records, non_access_lines
from tests.conftest import rows

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
LOG = (
    "request_id string, ts timestamp, instance string, method string, path string, status int, "
    "duration_ms double, remote_addr string, headers map<string,string>"
)


def log(spark, items):
    """Request-log rows; addresses and ids are made up for the test."""
    data = [
        (rid, T0 + dt.timedelta(milliseconds=ms), inst, "GET", path, status, dur, remote, headers)
        for rid, ms, inst, path, status, dur, remote, headers in items
    ]
    return spark.createDataFrame(data, LOG)


def test_client_ip_rules(spark):
    df = log(
        spark,
        [
            ("a", 0, "i", "/rank", 200, 1.0, "10.0.0.9", {"X-Forwarded-For": "192.168.1.1, 10.0.0.1"}),
            ("b", 0, "i", "/rank", 200, 1.0, "10.0.0.5", {"X-Forwarded-For": ""}),
            ("c", 0, "i", "/rank", 200, 1.0, "10.0.0.6", None),
            ("d", 0, "i", "/rank", 200, 1.0, "10.0.0.7", {"x-forwarded-for": " 1.2.3.4 ", "X-Real-IP": "5.6.7.8"}),
            ("e", 0, "i", "/rank", 200, 1.0, "10.0.0.8", {"X-Forwarded-For": "unknown", "X-Real-IP": "UNKNOWN", "HTTP_VIA": "9.9.9.9,1.1.1.1"}),
        ],
    )
    got = {r.request_id: (r.gateway_client, r.ingest_client) for r in Q.client_ips(df).collect()}
    assert got == {
        "a": ("192.168.1.1", "192.168.1.1"),
        "b": ("10.0.0.5", "10.0.0.5"),
        "c": ("10.0.0.6", "10.0.0.6"),
        "d": ("1.2.3.4", "1.2.3.4"),
        "e": ("unknown", "9.9.9.9"),
    }


def test_routes_and_correlation(spark):
    df = log(
        spark,
        [
            ("a", 0, "i", "/search", 200, 1.0, "r", {"X-Trace-Id": "t1", "X-Request-Id": "q1"}),
            ("b", 0, "i", "/search/suggest", 200, 1.0, "r", {"X-Trace-Id": "", "X-Request-Id": "q2"}),
            ("c", 0, "i", "/SEARCH", 200, 1.0, "r", None),
            ("d", 0, "i", "/searchx", 200, 1.0, "r", {}),
            ("d", 0, "i", "/searchx", 200, 1.0, "r", {}),
        ],
    )
    got = {r.request_id: (r.route, r.correlation_source, r.correlation_id) for r in Q.enrich(df).collect()}
    assert got["a"] == ("search", "trace", "t1")
    assert got["b"] == ("search", "request", "q2")
    assert got["c"][:2] == (None, "generated") and len(got["c"][2]) == 8
    assert got["d"][:2] == (None, "generated") and got["d"][2] != got["c"][2]


def test_rolling_window_matches_brute_force(spark, small):
    df = spark.read.parquet(f"{small}/request_log.parquet")
    fast = {r.request_id: r for r in Q.rolling_failure_rate(df, chunk_seconds=7).collect()}
    calls = (
        Q.distinct_requests(df)
        .select("request_id", "instance", Q.route_of(F.col("path")).alias("route"), "ts", "status", "duration_ms")
        .where("route is not null")
        .collect()
    )
    series = {}
    for c in sorted(calls, key=lambda c: (c.instance, c.route, c.ts, c.request_id)):
        series.setdefault((c.instance, c.route), []).append(c)
    checked = 0
    for seq in series.values():
        for i, c in enumerate(seq):
            window = seq[max(0, i - 49) : i + 1]
            fails = sum(1 for w in window if w.status is None) / len(window)
            slow = sum(1 for w in window if w.duration_ms is not None and w.duration_ms > 2000) / len(window)
            got = fast[c.request_id]
            assert got.calls == len(window)
            assert abs(got.failure_rate - fails) < 1e-12 and abs(got.slow_rate - slow) < 1e-12
            assert got.failure_flag == (len(window) >= 10 and fails >= 0.5)
            checked += 1
    assert checked == len(fast)


def test_histogram_is_cumulative(spark, small):
    hist = Q.latency_histogram(spark.read.parquet(f"{small}/request_log.parquet")).collect()
    order = ["10", "50", "100", "200", "500", "1000", "2000", "+Inf"]
    per_route = {}
    for r in hist:
        per_route.setdefault(r.route, {})[r.le] = r.cnt
    for counts in per_route.values():
        values = [counts[b] for b in order]
        assert values == sorted(values)


def test_over_quota_clients(spark):
    items = [(f"r{i}", i, "i", "/generator/start", 200, 1.0, "10.0.0.1", {"X-Forwarded-For": "7.7.7.7"}) for i in range(25)]
    items += [(f"s{i}", 1500 + i, "i", "/generator", 200, 1.0, "10.0.0.2", None) for i in range(12)]
    got = rows(Q.over_quota_clients(log(spark, items)), "client", "requests", "over_burst")
    assert got == [("10.0.0.2", 12, False), ("7.7.7.7", 25, True)]


def test_gateway_lines(spark):
    lines = [
        "2026-03-02 00:00:04.133  INFO 1 --- [x] g.f.AccessLogFilter : gw access rid=req-1 method=GET path=/rank/top status=200 OK",
        "2026-03-02 00:00:04.133  INFO 1 --- [x] g.f.AccessLogFilter : gw access rid=null method=GET path=/search status=404",
        "2026-03-02 00:00:04.133 ERROR 1 --- [x] g.f.AccessLogFilter : gw access rid=req-3 method=POST path=/ingest error=Connection refused: x",
        "2026-03-02 00:00:04.133  INFO 1 --- [x] g.f.AccessLogFilter : gw access rid=req-4 method=GET path=/rank/top sta",
        "2026-03-02 00:00:04.133  WARN 1 --- [x] something else",
    ]
    df = spark.createDataFrame([("h", T0, line) for line in lines], "host string, logged_at timestamp, line string")
    got = rows(access_records(df), "rid", "method", "path", "status", "reason", "error")
    assert sorted(got, key=str) == sorted(
        [
            ("req-1", "GET", "/rank/top", 200, "OK", None),
            (None, "GET", "/search", 404, "", None),
            ("req-3", "POST", "/ingest", None, None, "Connection refused: x"),
        ],
        key=str,
    )
    assert non_access_lines(df).count() == 2
