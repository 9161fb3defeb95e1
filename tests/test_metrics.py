import datetime as dt

from inkline.operators import metrics as M

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
BASE = int(T0.timestamp())
SCHEMA = "metric string, labels map<string,string>, ts timestamp, value double"


def samples(spark, items):
    """Scraped samples (metric, labels, seconds after T0, value), made up for the test."""
    return spark.createDataFrame([(m, l, T0 + dt.timedelta(seconds=s), v) for m, l, s, v in items], SCHEMA)


def test_counter_reset_adds_the_value_before_the_fall(spark):
    df = samples(spark, [("c", {"a": "1"}, s, v) for s, v in [(5, 10.0), (10, 20.0), (15, 5.0), (20, 15.0)]])
    grid = M.Grid(BASE + 30, BASE + 30, 30)
    r = M.series_rates(df, 30, grid).first()
    # increase 25 over samples spanning 15 s; gap to the range start 5 s, to the end 10 s (above 1.1 x 5 s: 2.5 s).
    assert abs(r.rate - 25 * (15 + 5 + 2.5) / 15 / 30) < 1e-9


def test_quantile_interpolates_in_the_first_bucket_reaching_rank(spark):
    items = []
    for le, per_5s in [("0.1", 50.0), ("0.2", 90.0), ("0.5", 100.0), ("+Inf", 100.0)]:
        for i in range(13):
            items.append(("http_server_requests_seconds_bucket", {"uri": "/search", "le": le}, 5 * i, per_5s * i))
    df = samples(spark, items)
    grid = M.Grid(BASE + 60, BASE + 60, 30)
    q = M.histogram_quantile(df, 0.95, "/search.*", grid).first().quantile
    assert abs(q - 0.35) < 1e-9


def test_counter_rate_sums_by_label(spark):
    items = []
    for inst in ["a:8080", "b:8080"]:
        for code in ["200", "500"]:
            for i in range(25):
                items.append(("http_server_requests_seconds_count", {"instance": inst, "status": code}, 5 * i, float(i * 5)))
    df = samples(spark, items)
    grid = M.Grid(BASE + 60, BASE + 120, 30)
    got = {(r.eval_ts, tuple(sorted(r.group_labels.items()))): r.rate for r in M.counter_rate(df, "http_server_requests_seconds_count", None, 60, ["instance"], grid).collect()}
    assert len(got) == 6
    assert all(abs(v - 2.0) < 1e-9 for v in got.values())
    ratio = M.error_ratio(df, grid=grid).collect()
    assert len(ratio) == 3 and all(abs(r.ratio - 0.5) < 1e-9 for r in ratio)


def test_alert_runs_fire_after_their_hold(spark):
    items = []
    for i in range(0, 121):
        state_open = 1.0 if 10 <= i <= 40 else 0.0
        items.append(("resilience4j_circuitbreaker_state", {"name": "cb", "state": "open"}, 5 * i, state_open))
    df = samples(spark, items)
    grid = M.grid_of(df)
    states = M.alert_states(df, grid).where("alert = 'CircuitBreakerOpen'").orderBy("eval_ts").collect()
    assert states[0].state == "pending"
    fired = [s for s in states if s.state == "firing"]
    assert fired and (fired[0].eval_ts - states[0].eval_ts).total_seconds() == 60
    # A condition that holds from the first evaluation time on is pending for its full duration too.
    early = samples(spark, [("resilience4j_circuitbreaker_state", {"state": "open"}, 5 * i, 1.0) for i in range(0, 60)])
    found = M.alert_states(early, M.grid_of(early)).orderBy("eval_ts").collect()
    assert [r.state for r in found[:4]] == ["pending", "pending", "firing", "firing"]
    episodes = M.alert_episodes(M.alert_states(df, grid), grid).collect()
    assert len(episodes) == 1 and episodes[0].fired_at == fired[0].eval_ts


def test_every_alert_rule_has_its_value_and_duration(spark):
    """Steady counters for 15 minutes: one of ten requests fails, 2 rejections a second, every search takes 0.4 to 0.5 s."""
    items = []
    for i in range(181):
        for status, per_s in (("200", 9.0), ("503", 1.0)):
            items.append((M.REQUESTS_COUNT, {"instance": "a:8080", "status": status}, 5 * i, 5 * i * per_s))
        items.append((M.RATELIMIT_REJECTED, {"route": "rank"}, 5 * i, 10.0 * i))
        for le, per_s in (("0.4", 0.0), ("0.5", 4.0), ("+Inf", 4.0)):
            items.append((M.REQUESTS_BUCKET, {"uri": "/search", "le": le}, 5 * i, 5 * i * per_s))
        for name, value in (("rank", 1.0), ("search", 1.0)):
            items.append((M.BREAKER_STATE, {"name": name, "state": "open"}, 5 * i, value))
            items.append((M.BREAKER_STATE, {"name": name, "state": "closed"}, 5 * i, 1.0))
    df = samples(spark, items)
    by_alert = {}
    for r in M.alert_states(df).orderBy("eval_ts").collect():
        by_alert.setdefault(r.alert, []).append(r)
    # An error ratio is a rate over a rate; the quantile lies 95 % into the bucket from 0.4 to 0.5.
    values = {"GatewayHighErrorRate": (0.1, 300), "RateLimitRejectionsHigh": (2.0, 60), "SearchLatencyP95High": (0.495, 300), "CircuitBreakerOpen": (2.0, 60)}
    assert by_alert.keys() == values.keys()
    for alert, (value, hold) in values.items():
        found = by_alert[alert]
        assert abs(found[-1].value - value) < 1e-9, alert
        fired = [r.eval_ts for r in found if r.state == "firing"]
        assert (fired[0] - found[0].eval_ts).total_seconds() == hold, alert


def test_incident_errors_by_source(spark):
    items = []
    for instance, uri, errors in [("a:8080", "/rank", 3.0), ("b:8080", "/rank", 1.0), ("b:8080", None, 1.0), ("c:9090", "/rank", 9.0)]:
        for status in ("200", "500"):
            labels = {"instance": instance, "status": status, **({"uri": uri} if uri else {})}
            value = 0.0
            for i in range(361):
                # No errors in the first ten and the last ten minutes.
                value += 5.0 if status == "200" else errors if 120 < i <= 240 else 0.0
                items.append(("http_server_requests_seconds_count", labels, 5 * i, value))
    df = samples(spark, items)
    grid = M.grid_of(df)
    episodes = M.alert_episodes(M.alert_states(df, grid), grid)
    found = {(r.instance, r.uri): r for r in M.incident_sources(df, episodes, grid).collect()}
    assert set(found) == {("a:8080", "/rank"), ("b:8080", "/rank"), ("b:8080", "")}
    shares = [found[k].share for k in (("a:8080", "/rank"), ("b:8080", "/rank"), ("b:8080", ""))]
    assert all(abs(a - b) < 1e-9 for a, b in zip(shares, (0.6, 0.2, 0.2)))
    rates = M.counter_rate(df, M.REQUESTS_COUNT, {"instance": "a:8080", "status": "500"}, 300, (), grid).collect()
    episode = episodes.first()
    inside = [r.rate for r in rates if episode.active_at <= r.eval_ts < episode.resolved_at]
    assert abs(found["a:8080", "/rank"].error_rate - sum(inside) / len(inside)) < 1e-9
    assert all(r.before_rate == 0 for r in found.values())


def test_samples_are_sorted_without_their_labels(spark):
    """A sample is a few numbers; its labels may be hundreds of characters."""
    samples = spark.sql("SELECT 'm' AS metric, map('uri', repeat('x', 500)) AS labels, timestamp_seconds(id * 10) AS ts, double(id) AS value FROM range(9)")
    assert max(len(str(tuple(r))) for r in M.with_previous(samples).collect()) < 200
    assert {r.series[0].value for r in M.series_rates(samples, 30, M.grid_of(samples)).collect()} == {"x" * 500}
