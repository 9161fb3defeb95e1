"""Request-log analytics of the gateway: routes, clients, latency and rate limits.

The gateway's per-request logic (routing by path, client attribution for the
rate limiter, the circuit breaker's count-based window, the limiter quotas)
is restated as jobs over the request log; they report on traffic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkline.functions.strings import floor_div, trim_control, utc_day

# Gateway routes, matched by path prefix (case-sensitive).
ROUTES = ["ingest", "rank", "catalog", "search", "generator"]
# Headers the ingest service tries, in order, to find the client address.
INGEST_CLIENT_HEADERS = [
    "X-Forwarded-For",
    "X-Real-IP",
    "Proxy-Client-IP",
    "WL-Proxy-Client-IP",
    "HTTP_X_FORWARDED_FOR",
    "HTTP_X_FORWARDED",
    "HTTP_X_CLUSTER_CLIENT_IP",
    "HTTP_CLIENT_IP",
    "HTTP_FORWARDED_FOR",
    "HTTP_FORWARDED",
    "HTTP_VIA",
    "REMOTE_ADDR",
]
SLOW_REQUEST_MS = 1000.0
# Request latency histogram bounds in milliseconds.
LATENCY_BOUNDS_MS = [10, 50, 100, 200, 500, 1000, 2000]
# Latency objectives: path prefix, and the milliseconds under which the 95th percentile must stay.
LATENCY_OBJECTIVES = {"rank": ("/rank/top", 200.0), "search": ("/search", 300.0)}
# Circuit breaker: count-based window, minimum calls, thresholds, slow-call duration.
BREAKER_WINDOW = 50
BREAKER_MIN_CALLS = 10
BREAKER_FAILURE_RATE = 0.5
BREAKER_SLOW_RATE = 0.5
BREAKER_SLOW_MS = 2000.0
# Rate limiter quotas per route: (replenish rate per second, burst capacity).
DEFAULT_QUOTAS = {
    "ingest": (200, 400),
    "rank": (300, 600),
    "catalog": (100, 200),
    "search": (200, 400),
    "generator": (10, 20),
}
# Time span of one chunk of a route's call sequence in the rolling-window scan.
DEFAULT_CHUNK_SECONDS = 60


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request id; rows logged twice are identical copies."""
    return log.dropDuplicates(["request_id"])


def route_of(path: Column) -> Column:
    out = F.lit(None).cast("string")
    for name in reversed(ROUTES):
        out = F.when((path == f"/{name}") | path.startswith(f"/{name}/"), F.lit(name)).otherwise(out)
    return out


def header(headers: Column, name: str) -> Column:
    """Value of a header, name matched in any case; null when absent or the map is null."""
    wanted = name.lower()
    found = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == wanted)
    return F.try_element_at(found, F.lit(1))["value"]


def first_listed(value: Column) -> Column:
    """Text before the first comma, trimmed."""
    return trim_control(F.substring_index(value, ",", 1))


def gateway_client(headers: Column, remote_addr: Column) -> Column:
    xff = header(headers, "X-Forwarded-For")
    usable = xff.isNotNull() & ~xff.rlike(r"^\p{javaWhitespace}*$")
    return F.when(usable, first_listed(xff)).otherwise(F.coalesce(remote_addr, F.lit("unknown")))


def ingest_client(headers: Column, remote_addr: Column) -> Column:
    out = remote_addr
    for name in reversed(INGEST_CLIENT_HEADERS):
        v = header(headers, name)
        usable = v.isNotNull() & (F.length(v) > 0) & (F.lower(v) != "unknown")
        out = F.when(usable, first_listed(v)).otherwise(out)
    return out


def client_ips(log: DataFrame) -> DataFrame:
    reqs = distinct_requests(log)
    return reqs.select(
        "request_id",
        gateway_client(F.col("headers"), F.col("remote_addr")).alias("gateway_client"),
        ingest_client(F.col("headers"), F.col("remote_addr")).alias("ingest_client"),
    )


def short_id(value: Column) -> Column:
    """8 characters for 96 bits of a value's hash: each is one of the 4,096 ideographs from U+4E00 on.

    With letters and digits, 8 characters hold 48 bits, and ids repeat among some ten million requests.
    """
    hashed = F.sha2(value, 256)
    units = [F.hex(F.conv(F.substring(hashed, 3 * i + 1, 3), 16, 10).cast("int") + 0x4E00) for i in range(8)]
    return F.decode(F.unhex(F.concat(*units)), "UTF-16BE")


def enrich(log: DataFrame) -> DataFrame:
    """Route and correlation id: trace header, else request-id header, else a generated id."""
    trace = header(F.col("headers"), "X-Trace-Id")
    request = header(F.col("headers"), "X-Request-Id")
    has_trace = trace.isNotNull() & (F.length(trace) > 0)
    has_request = request.isNotNull() & (F.length(request) > 0)
    generated = short_id(F.col("request_id"))
    return distinct_requests(log).select(
        "request_id",
        "ts",
        route_of(F.col("path")).alias("route"),
        F.when(has_trace, "trace").when(has_request, "request").otherwise("generated").alias("correlation_source"),
        F.when(has_trace, trace).when(has_request, request).otherwise(generated).alias("correlation_id"),
    )


def slow_requests(log: DataFrame, threshold_ms: float = SLOW_REQUEST_MS) -> DataFrame:
    return distinct_requests(log.where(F.col("duration_ms") > threshold_ms)).select(
        "request_id", "ts", "instance", "method", "path", "status", "duration_ms"
    )


def rejections_by_route(log: DataFrame) -> DataFrame:
    return (
        distinct_requests(log.where(F.col("status") == 429))
        .groupBy(F.coalesce(route_of(F.col("path")), F.lit("unknown")).alias("route"))
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def latency_histogram(log: DataFrame, bounds_ms: Sequence[float] = LATENCY_BOUNDS_MS) -> DataFrame:
    """Cumulative counts per route at each bound, plus +Inf."""
    timed = distinct_requests(log.where(F.col("duration_ms").isNotNull()))
    labels = [str(b) for b in bounds_ms] + ["+Inf"]
    aggs = [F.count_if(F.col("duration_ms") <= float(b)).alias(f"le_{i}") for i, b in enumerate(bounds_ms)]
    aggs.append(F.count(F.lit(1)).alias(f"le_{len(bounds_ms)}"))
    per_route = timed.groupBy(F.coalesce(route_of(F.col("path")), F.lit("unknown")).alias("route")).agg(*aggs)
    return per_route.select(
        "route",
        F.explode(
            F.array(*[F.struct(F.lit(lab).alias("le"), F.col(f"le_{i}").alias("cnt")) for i, lab in enumerate(labels)])
        ).alias("b"),
    ).select("route", "b.le", F.col("b.cnt").cast("bigint").alias("cnt"))


def rolling_failure_rate(log: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Failure and slow shares over each call's window of the last 50 calls per instance and route.

    One (instance, route) can carry a large share of all calls, so its call
    sequence is not sorted in one task. Calls are cut into time chunks; chunk
    totals give each chunk's starting call number and running failure and slow
    counts (a small prefix sum), a running count inside each chunk completes
    them, and the counts 50 calls back come from an equi-join on the call number.
    """
    calls = distinct_requests(log).select(
        "request_id",
        "instance",
        route_of(F.col("path")).alias("route"),
        "ts",
        F.col("status").isNull().cast("int").alias("failed"),
        F.coalesce(F.col("duration_ms") > BREAKER_SLOW_MS, F.lit(False)).cast("int").alias("slow"),
    ).where(F.col("route").isNotNull())
    chunk_us = int(chunk_seconds) * 1_000_000
    calls = calls.withColumn("chunk", floor_div(F.unix_micros("ts"), chunk_us))
    series = ["instance", "route"]
    totals = calls.groupBy(*series, "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("failed").alias("f"), F.sum("slow").alias("s")
    )
    before = Window.partitionBy(*series).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *series,
        "chunk",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
        F.coalesce(F.sum("f").over(before), F.lit(0)).alias("f0"),
        F.coalesce(F.sum("s").over(before), F.lit(0)).alias("s0"),
    )
    inside = Window.partitionBy(*series, "chunk").orderBy("ts", "request_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    numbered = (
        calls.withColumn("i", F.count(F.lit(1)).over(inside))
        .withColumn("cf", F.sum("failed").over(inside))
        .withColumn("cs", F.sum("slow").over(inside))
        .join(offsets, [*series, "chunk"])
        .select(
            "request_id",
            *series,
            (F.col("n0") + F.col("i")).alias("seq"),
            (F.col("f0") + F.col("cf")).alias("cum_failed"),
            (F.col("s0") + F.col("cs")).alias("cum_slow"),
        )
    )
    back = numbered.select(
        *series,
        (F.col("seq") + BREAKER_WINDOW).alias("seq"),
        F.col("cum_failed").alias("prev_failed"),
        F.col("cum_slow").alias("prev_slow"),
    )
    joined = numbered.join(back, [*series, "seq"], "left")
    n_calls = F.least(F.col("seq"), F.lit(BREAKER_WINDOW)).cast("int")
    failure_rate = (F.col("cum_failed") - F.coalesce("prev_failed", F.lit(0))) / n_calls
    slow_rate = (F.col("cum_slow") - F.coalesce("prev_slow", F.lit(0))) / n_calls
    return joined.select(
        "request_id",
        "instance",
        "route",
        n_calls.alias("calls"),
        failure_rate.cast("double").alias("failure_rate"),
        slow_rate.cast("double").alias("slow_rate"),
        ((n_calls >= BREAKER_MIN_CALLS) & (failure_rate >= BREAKER_FAILURE_RATE)).alias("failure_flag"),
        ((n_calls >= BREAKER_MIN_CALLS) & (slow_rate >= BREAKER_SLOW_RATE)).alias("slow_flag"),
    )


def over_quota_clients(log: DataFrame, quotas: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Client-seconds above a route's replenish rate; ``over_burst`` when above the burst too."""
    quotas = dict(DEFAULT_QUOTAS if quotas is None else quotas)
    spark = log.sparkSession
    # One row per route: a fixed, tiny broadcast.
    quota_df = F.broadcast(
        spark.createDataFrame([(r, int(a), int(b)) for r, (a, b) in quotas.items()], "route string, rate int, burst int")
    )
    reqs = distinct_requests(log).select(
        route_of(F.col("path")).alias("route"),
        gateway_client(F.col("headers"), F.col("remote_addr")).alias("client"),
        F.date_trunc("second", F.col("ts")).alias("second"),
    ).where(F.col("route").isNotNull())
    counts = reqs.groupBy("route", "client", "second").agg(F.count(F.lit(1)).alias("requests"))
    return (
        counts.join(quota_df, "route")
        .where(F.col("requests") > F.col("rate"))
        .select("route", "client", "second", "requests", (F.col("requests") > F.col("burst")).alias("over_burst"))
    )


def latency_objectives(log: DataFrame, objectives: Mapping[str, tuple[str, float]] = LATENCY_OBJECTIVES) -> DataFrame:
    """Per objective and UTC day: requests, slow ones, the exact 95th percentile, the share of the error budget used, and the verdict.

    One request in twenty may be slow. Requests are first counted by whole milliseconds, which shows where the
    percentile lies; only the requests of that millisecond are then put in order.
    """
    matched = [(F.col("path").startswith(prefix), name, limit) for name, (prefix, limit) in objectives.items()]
    timed = log.where(F.col("duration_ms").isNotNull()).select(
        "request_id",
        utc_day("ts").alias("day"),
        F.coalesce(*[F.when(match, F.struct(F.lit(name).alias("name"), F.lit(limit).alias("limit"))) for match, name, limit in matched]).alias("o"),
        "duration_ms",
        F.round("duration_ms").alias("ms"),
    )
    requests = distinct_requests(timed.where(F.col("o").isNotNull())).select(F.col("o.name").alias("objective"), "o.limit", "day", "duration_ms", "ms")
    key = ["objective", "day"]
    counts = requests.groupBy(*key, "ms").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("duration_ms") >= F.col("limit")).alias("slow"), F.first("limit").alias("limit")
    )
    whole, upto = Window.partitionBy(*key), Window.partitionBy(*key).orderBy("ms")
    counts = counts.select(
        *key, "ms", "n", "limit", F.sum("n").over(upto).alias("reached"), F.sum("n").over(whole).alias("requests"), F.sum("slow").over(whole).alias("slow")
    )
    # The percentile is the value of this place among all durations in order, in whole numbers.
    place = floor_div(F.col("requests") * 19 + 19, 20)
    before = F.col("reached") - F.col("n")
    holding = counts.where((F.col("reached") >= place) & (before < place)).select(*key, "ms", "limit", "requests", "slow", (place - before).alias("place"))
    inside = requests.groupBy(*key, "ms", "duration_ms").agg(F.count(F.lit(1)).alias("n")).join(holding, [*key, "ms"])
    inside = inside.withColumn("reached", F.sum("n").over(Window.partitionBy(*key).orderBy("duration_ms")))
    return (
        inside.where(F.col("reached") >= F.col("place"))
        .groupBy(*key, "limit", "requests", "slow")
        .agg(F.min("duration_ms").alias("p95_ms"))
        .select(*key, "requests", "slow", "p95_ms", (F.col("slow") * 20 / F.col("requests")).alias("budget_used"), (F.col("p95_ms") < F.col("limit")).alias("met"))
    )
