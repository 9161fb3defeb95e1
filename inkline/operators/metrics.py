"""Time-series analytics over scraped metric samples: rates, ratios, quantiles and alerts.

A series is a metric with its whole label map. Rates follow the extrapolated
counter-rate rule of the dashboards' ``rate(c[range])``: at each evaluation
time T (multiples of the step), the samples in (T - range, T] give the
increase (a fall is a counter reset and adds the value before it), which is
extrapolated towards the range edges and divided by the range.

Each sample is fanned out to the evaluation times whose range holds it, so a
rate is an ordinary grouped aggregation per (series, T).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkline.functions.strings import floor_div

DEFAULT_STEP_S = 30
# Time span of one chunk of a series in the previous-sample scan.
DEFAULT_CHUNK_S = 3600
EXTRAPOLATION_THRESHOLD = 1.1

# Alert rules: thresholds and hold durations.
ERROR_RATIO_THRESHOLD = 0.05
REJECTION_RATE_THRESHOLD = 1.0
SEARCH_P95_THRESHOLD = 0.3
ALERT_RANGE_S = 300
ALERTS_FOR_S = {
    "GatewayHighErrorRate": 300,
    "RateLimitRejectionsHigh": 60,
    "SearchLatencyP95High": 300,
    "CircuitBreakerOpen": 60,
}

REQUESTS_COUNT = "http_server_requests_seconds_count"
REQUESTS_BUCKET = "http_server_requests_seconds_bucket"
RATELIMIT_REJECTED = "gateway_ratelimit_rejected_total"
BREAKER_STATE = "resilience4j_circuitbreaker_state"
RANK_UPDATES = "rank_redis_updates_total"
GENERATOR_EVENTS = "generator_events_published_total"
GATEWAY_INSTANCES = ".*8080.*"


@dataclass(frozen=True)
class Grid:
    """Evaluation times: multiples of ``step_s`` between ``lo_s`` and ``hi_s`` (epoch seconds)."""

    lo_s: int
    hi_s: int
    step_s: int = DEFAULT_STEP_S


def grid_of(samples: DataFrame, step_s: int = DEFAULT_STEP_S) -> Grid:
    """Grid from the first to the last sample time (one small aggregate)."""
    row = samples.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if row["lo"] is None:
        return Grid(1, 0, step_s)
    lo = -(-row["lo"] // (step_s * 1_000_000)) * step_s
    hi = (row["hi"] // (step_s * 1_000_000)) * step_s
    return Grid(int(lo), int(hi), step_s)


def label(name: str) -> Column:
    """A label's value; a missing label reads as the empty string."""
    return F.coalesce(F.col("labels")[name], F.lit(""))


def select_series(samples: DataFrame, metric: str, matchers: Mapping[str, str | tuple[str, str]] | None = None) -> DataFrame:
    """Samples of one metric whose labels match; a matcher is a value (exact) or ("=~", regex).

    Regular expressions are anchored at both ends.
    """
    out = samples.where(F.col("metric") == metric)
    for name, m in (matchers or {}).items():
        if isinstance(m, tuple) and m[0] == "=~":
            out = out.where(label(name).rlike(f"^(?:{m[1]})$"))
        elif isinstance(m, tuple) and m[0] == "!=":
            out = out.where(label(name) != m[1])
        else:
            value = m[1] if isinstance(m, tuple) else m
            out = out.where(label(name) == value)
    return out


def _series_key() -> Column:
    """Labels as a sorted entry array: groupable, unlike a map."""
    return F.array_sort(F.map_entries(F.col("labels")))


def _series_id() -> Column:
    """128 bits of hash that stand for a series' labels, which are far longer than its samples."""
    return F.struct(F.xxhash64(_series_key()).alias("a"), F.xxhash64(F.lit(1), _series_key()).alias("b"))


def with_previous(samples: DataFrame, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Samples with the ``series_id`` and the previous sample of their series (``prev_t``, ``prev_v``); duplicates dropped.

    A series is cut into time chunks so no series is sorted in one task; the
    last sample of each chunk (a small table) links a chunk's first sample to
    the chunk before it.
    """
    chunk_us = int(chunk_s) * 1_000_000
    s = samples.select(
        "metric",
        _series_id().alias("series_id"),
        (F.unix_micros("ts") / 1e6).alias("t"),
        floor_div(F.unix_micros("ts"), chunk_us).alias("chunk"),
        "value",
    ).dropDuplicates(["metric", "series_id", "t"])
    last = s.groupBy("metric", "series_id", "chunk").agg(F.max("t").alias("last_t"), F.max_by("value", "t").alias("last_v"))
    chunk_order = Window.partitionBy("metric", "series_id").orderBy("chunk")
    before = [F.lag(name).over(chunk_order).alias(f"chunk_{name}") for name in ("last_t", "last_v")]
    prev_chunk = last.select("metric", "series_id", "chunk", *before)
    inside = Window.partitionBy("metric", "series_id", "chunk").orderBy("t")
    return (
        s.withColumn("lag_t", F.lag("t").over(inside))
        .withColumn("lag_v", F.lag("value").over(inside))
        .join(prev_chunk, ["metric", "series_id", "chunk"])
        .select(
            "metric",
            "series_id",
            "t",
            "value",
            F.coalesce("lag_t", "chunk_last_t").alias("prev_t"),
            F.coalesce("lag_v", "chunk_last_v").alias("prev_v"),
        )
    )


def fan_out(samples: DataFrame, range_s: int, grid: Grid) -> DataFrame:
    """One row per sample and evaluation time T with T - range < t <= T."""
    step = grid.step_s
    first_k = F.ceil(F.col("t") / step)
    last_k = F.ceil((F.col("t") + range_s) / step) - 1
    return (
        samples.withColumn("k", F.explode(F.sequence(first_k.cast("bigint"), last_k.cast("bigint"))))
        .withColumn("eval_s", (F.col("k") * step).cast("double"))
        .where((F.col("eval_s") >= grid.lo_s) & (F.col("eval_s") <= grid.hi_s) & (F.col("eval_s") - range_s < F.col("t")))
        .drop("k")
    )


def series_rates(samples: DataFrame, range_s: int, grid: Grid) -> DataFrame:
    """Per-series extrapolated rate at every evaluation time: (metric, series, T, rate). Labels are joined to the rates only."""
    labels = samples.select("metric", _series_id().alias("series_id"), _series_key().alias("series")).distinct()
    fanned = fan_out(with_previous(samples), range_s, grid)
    in_range_fall = (F.col("prev_t") > F.col("eval_s") - range_s) & (F.col("value") < F.col("prev_v"))
    agg = fanned.groupBy("metric", "series_id", "eval_s").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("t").alias("t_first"),
        F.max("t").alias("t_last"),
        F.min_by("value", "t").alias("v_first"),
        F.max_by("value", "t").alias("v_last"),
        F.sum(F.when(in_range_fall, F.col("prev_v")).otherwise(F.lit(0.0))).alias("resets"),
    ).where(F.col("n") >= 2)
    increase = F.col("v_last") - F.col("v_first") + F.col("resets")
    sampled = F.col("t_last") - F.col("t_first")
    avg_gap = sampled / (F.col("n") - 1)
    threshold = avg_gap * EXTRAPOLATION_THRESHOLD
    gap_start = F.col("t_first") - (F.col("eval_s") - range_s)
    gap_end = F.col("eval_s") - F.col("t_last")
    gap_start = F.when(gap_start >= threshold, avg_gap / 2).otherwise(gap_start)
    gap_end = F.when(gap_end >= threshold, avg_gap / 2).otherwise(gap_end)
    to_zero = sampled * F.col("v_first") / F.col("increase")
    rates = (
        agg.withColumn("increase", increase)
        .withColumn("gap_start", gap_start)
        .withColumn("gap_end", gap_end)
        .withColumn(
            "gap_start",
            F.when((F.col("increase") > 0) & (F.col("v_first") >= 0), F.least(F.col("gap_start"), to_zero)).otherwise(
                F.col("gap_start")
            ),
        )
        .where(sampled > 0)
        .select(
            "metric",
            "series_id",
            "eval_s",
            (F.col("increase") * (sampled + F.col("gap_start") + F.col("gap_end")) / sampled / range_s).alias("rate"),
        )
    )
    return rates.join(labels, ["metric", "series_id"]).select("metric", "series", "eval_s", "rate")


def eval_ts(T: Column) -> Column:
    return F.timestamp_seconds(T.cast("bigint"))


def counter_rate(
    samples: DataFrame,
    metric: str,
    matchers: Mapping[str, str | tuple[str, str]] | None = None,
    range_s: int = 60,
    by: Sequence[str] | None = (),
    grid: Grid | None = None,
) -> DataFrame:
    """``sum by (by) (rate(metric{matchers}[range]))`` at every evaluation time; for each series if ``by`` is None.

    An empty label counts as absent.
    """
    grid = grid or grid_of(samples)
    rates = series_rates(select_series(samples, metric, matchers), range_s, grid)
    group = F.filter("series", lambda e: F.coalesce(e["value"] != "", F.lit(False)))
    if by is not None:
        group = F.filter(group, lambda e: e["key"].isin(list(by)) if by else F.lit(False))
    return (
        rates.withColumn("group", group)
        .groupBy("eval_s", "group")
        .agg(F.sum("rate").alias("rate"))
        .select(eval_ts(F.col("eval_s")).alias("eval_ts"), F.map_from_entries("group").alias("group_labels"), "rate")
    )


def error_ratio(
    samples: DataFrame, grid: Grid | None = None, range_s: int = ALERT_RANGE_S, instances: str = GATEWAY_INSTANCES
) -> DataFrame:
    """Share of 5xx responses of the matching instances: summed 5xx rate over summed rate, per evaluation time."""
    grid = grid or grid_of(samples)
    rates = series_rates(
        select_series(samples, REQUESTS_COUNT, {"instance": ("=~", instances)}), range_s, grid
    )
    status = F.filter("series", lambda e: e["key"] == "status")
    is_5xx = F.coalesce(F.try_element_at(status, F.lit(1))["value"].rlike("^5..$"), F.lit(False))
    return (
        rates.groupBy("eval_s")
        .agg(F.sum(F.when(is_5xx, F.col("rate")).otherwise(0.0)).alias("num"), F.sum("rate").alias("den"))
        .where(F.col("den").isNotNull() & (F.col("den") != 0))
        .select(eval_ts(F.col("eval_s")).alias("eval_ts"), (F.col("num") / F.col("den")).alias("ratio"))
    )


def _le_number(le: Column) -> Column:
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))


def histogram_quantile(
    samples: DataFrame,
    q: float = 0.95,
    uri_regex: str = "/search.*",
    grid: Grid | None = None,
    range_s: int = ALERT_RANGE_S,
) -> DataFrame:
    """Quantile from cumulative buckets: sum rates by ``le``, interpolate in the first bucket reaching q x total."""
    grid = grid or grid_of(samples)
    rates = series_rates(select_series(samples, REQUESTS_BUCKET, {"uri": ("=~", uri_regex)}), range_s, grid)
    le = F.try_element_at(F.filter("series", lambda e: e["key"] == "le"), F.lit(1))["value"]
    buckets = (
        rates.withColumn("le", _le_number(le))
        .where(F.col("le").isNotNull())
        .groupBy("eval_s", "le")
        .agg(F.sum("rate").alias("v"))
    )
    by_bound = Window.partitionBy("eval_s").orderBy("le")
    buckets = (
        buckets.withColumn("v", F.max("v").over(by_bound.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("lower", F.coalesce(F.lag("le").over(by_bound), F.lit(0.0)))
        .withColumn("below", F.coalesce(F.lag("v").over(by_bound), F.lit(0.0)))
    )
    per_t = buckets.groupBy("eval_s").agg(
        F.max(F.when(F.col("le") == float("inf"), F.col("v"))).alias("total"),
        F.max(F.when(F.col("le") != float("inf"), F.col("le"))).alias("max_finite"),
    ).where(F.col("total").isNotNull() & (F.col("total") > 0))
    ranked = buckets.join(per_t, "eval_s").withColumn("rank", F.lit(q) * F.col("total"))
    first = ranked.where(F.col("v") >= F.col("rank")).groupBy("eval_s").agg(
        F.min_by(F.struct("le", "lower", "below", "v", "rank", "max_finite"), "le").alias("b")
    )
    b = F.col("b")
    value = F.when(b["le"] == float("inf"), b["max_finite"]).otherwise(
        b["lower"] + (b["le"] - b["lower"]) * (b["rank"] - b["below"]) / (b["v"] - b["below"])
    )
    return first.select(eval_ts(F.col("eval_s")).alias("eval_ts"), value.alias("quantile")).where(
        F.col("quantile").isNotNull()
    )


def open_breakers(samples: DataFrame, grid: Grid, lookback_s: int = ALERT_RANGE_S) -> DataFrame:
    """Sum over open-state breaker series of each series' latest sample in (T - lookback, T]."""
    fanned = fan_out(
        select_series(samples, BREAKER_STATE, {"state": "open"}).select(
            _series_key().alias("series"), (F.unix_micros("ts") / 1e6).alias("t"), "value"
        ),
        lookback_s,
        grid,
    )
    latest = fanned.groupBy("series", "eval_s").agg(F.max_by("value", "t").alias("v"))
    return latest.groupBy("eval_s").agg(F.sum("v").alias("value"))


def alert_conditions(samples: DataFrame, grid: Grid | None = None) -> DataFrame:
    """(alert, T, value) wherever an alert's condition holds."""
    grid = grid or grid_of(samples)
    errors = error_ratio(samples, grid).select(
        F.lit("GatewayHighErrorRate").alias("alert"), F.col("eval_ts"), F.col("ratio").alias("value")
    ).where(F.col("value") > ERROR_RATIO_THRESHOLD)
    rejections = (
        counter_rate(samples, RATELIMIT_REJECTED, range_s=ALERT_RANGE_S, grid=grid)
        .select(F.lit("RateLimitRejectionsHigh").alias("alert"), "eval_ts", F.col("rate").alias("value"))
        .where(F.col("value") > REJECTION_RATE_THRESHOLD)
    )
    latency = (
        histogram_quantile(samples, 0.95, "/search.*", grid)
        .select(F.lit("SearchLatencyP95High").alias("alert"), "eval_ts", F.col("quantile").alias("value"))
        .where(F.col("value") > SEARCH_P95_THRESHOLD)
    )
    breakers = (
        open_breakers(samples, grid)
        .select(F.lit("CircuitBreakerOpen").alias("alert"), eval_ts(F.col("eval_s")).alias("eval_ts"), "value")
        .where(F.col("value") > 0)
    )
    return errors.unionByName(rejections).unionByName(latency).unionByName(breakers)


def alert_states(samples: DataFrame, grid: Grid | None = None) -> DataFrame:
    """Pending or firing per alert and evaluation time where the condition holds.

    A run is a maximal sequence of consecutive evaluation times at which the
    condition holds (gaps and islands: T minus its step index is constant
    within a run). The alert fires at T when the condition held at every
    evaluation time from T minus its hold duration to T, that is when its run
    began by then. One that holds from the first evaluation time on is pending
    for its full duration too.
    """
    grid = grid or grid_of(samples)
    holds = alert_conditions(samples, grid).withColumn("t", F.unix_seconds("eval_ts"))
    spark = samples.sparkSession
    hold_for = F.broadcast(
        spark.createDataFrame(list(ALERTS_FOR_S.items()), "alert string, for_s int")
    )
    order = Window.partitionBy("alert").orderBy("t")
    runs = (
        holds.withColumn("run", F.col("t") - F.row_number().over(order) * grid.step_s)
        .withColumn("run_start", F.min("t").over(Window.partitionBy("alert", "run")))
        .join(hold_for, "alert")
    )
    return runs.select(
        "alert",
        "eval_ts",
        F.col("value").cast("double").alias("value"),
        F.when(F.col("run_start") <= F.col("t") - F.col("for_s"), "firing").otherwise("pending").alias("state"),
        "run",
        "t",
    )


def alert_episodes(states: DataFrame, grid: Grid) -> DataFrame:
    """Runs that reach firing: when each became active, fired and resolved, and its peak value."""
    runs = states.groupBy("alert", "run").agg(
        F.min("eval_ts").alias("active_at"),
        F.min(F.when(F.col("state") == "firing", F.col("eval_ts"))).alias("fired_at"),
        F.max("t").alias("last_t"),
        F.max("value").alias("peak_value"),
    )
    return runs.where(F.col("fired_at").isNotNull()).select(
        "alert",
        "active_at",
        "fired_at",
        F.when(F.col("last_t") < grid.hi_s, F.timestamp_seconds(F.col("last_t") + grid.step_s)).alias("resolved_at"),
        "peak_value",
    )


def dashboard_panels(samples: DataFrame, grid: Grid | None = None) -> DataFrame:
    """Every panel of the service dashboards: (panel, eval_ts, labels, value) wherever it has a value."""
    grid = grid or grid_of(samples)
    rates = {
        "http_rps": (REQUESTS_COUNT, None, ("instance",)),
        "search_rps": (REQUESTS_COUNT, {"uri": ("=~", "/search.*")}, ("instance",)),
        "rejections": (RATELIMIT_REJECTED, None, ("route",)),
        "rank_updates": (RANK_UPDATES, None, None),
        "generator_events": (GENERATOR_EVENTS, None, None),
    }
    curves = {name: counter_rate(samples, metric, matchers, 60, by, grid) for name, (metric, matchers, by) in rates.items()}
    curves["error_share"] = error_ratio(samples, grid, instances=".*")
    curves["search_p95"] = histogram_quantile(samples, 0.95, "/search.*", grid)
    curves["rank_p95"] = histogram_quantile(samples, 0.95, "/rank/top.*", grid)
    panels = []
    for name, curve in curves.items():
        labels = F.col("group_labels") if "group_labels" in curve.columns else F.create_map().cast("map<string,string>")
        panels.append(curve.select(F.lit(name).alias("panel"), "eval_ts", labels.alias("labels"), F.col(curve.columns[-1]).alias("value")))
    return reduce(DataFrame.unionByName, panels)


def incident_sources(samples: DataFrame, episodes: DataFrame, grid: Grid, range_s: int = ALERT_RANGE_S) -> DataFrame:
    """Where the 5xx responses of each high-error incident came from: rates by instance and uri, during it and ``range_s`` before it.

    ``episodes`` comes from ``alert_episodes``. An incident meets the rates by its evaluation times, so no ranges are joined.
    """
    start, last = F.unix_seconds("active_at"), F.coalesce(F.unix_seconds("resolved_at") - grid.step_s, F.lit(grid.hi_s).cast("bigint"))
    during = F.transform(F.sequence(start, last, F.lit(grid.step_s).cast("bigint")), lambda t: F.struct(t.alias("t"), F.lit(True).alias("during")))
    before = F.array(F.struct((start - range_s).alias("t"), F.lit(False).alias("during")))
    times = episodes.where(F.col("alert") == "GatewayHighErrorRate").select("active_at", F.size(during).alias("n_times"), F.inline(F.concat(during, before)))
    errors = select_series(samples, REQUESTS_COUNT, {"instance": ("=~", GATEWAY_INSTANCES), "status": ("=~", "5..")})

    def name(key: str) -> Column:
        return F.coalesce(F.try_element_at(F.filter("series", lambda e: e["key"] == key), F.lit(1))["value"], F.lit(""))

    rates = series_rates(errors, range_s, grid).groupBy(F.col("eval_s").cast("bigint").alias("t"), name("instance").alias("instance"), name("uri").alias("uri"))
    rates = rates.agg(F.sum(F.coalesce(F.nanvl("rate", F.lit(0.0)), F.lit(0.0))).alias("rate"))
    held = F.coalesce(F.sum(F.when(F.col("during"), F.col("rate"))), F.lit(0.0))
    earlier = F.coalesce(F.sum(F.when(~F.col("during"), F.col("rate"))), F.lit(0.0))
    found = times.join(rates, "t").groupBy("active_at", "n_times", "instance", "uri").agg(held.alias("held"), earlier.alias("earlier"))
    return found.where(F.col("held") > 0).select(
        "active_at",
        "instance",
        "uri",
        (F.col("held") / F.col("n_times")).alias("error_rate"),
        F.when(start - range_s >= grid.lo_s, F.col("earlier")).alias("before_rate"),
        (F.col("held") / F.sum("held").over(Window.partitionBy("active_at"))).alias("share"),
    )
