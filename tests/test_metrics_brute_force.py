"""Counter rates and bucket quantiles compared with a plain-Python evaluation over the given samples."""

import math
import os
from collections import defaultdict

import pytest

from inkline.operators import metrics as M


def series_samples(rows):
    by_series = defaultdict(dict)
    for r in rows:
        key = (r.metric, tuple(sorted(r.labels.items())))
        t = r.ts.timestamp()
        by_series[key].setdefault(t, r.value)
    return {k: sorted(v.items()) for k, v in by_series.items()}


def rate(samples, T, R):
    inside = [(t, v) for t, v in samples if T - R < t <= T]
    if len(inside) < 2:
        return None
    inc = inside[-1][1] - inside[0][1]
    for (t0, v0), (t1, v1) in zip(inside, inside[1:]):
        if v1 < v0:
            inc += v0
    s = inside[-1][0] - inside[0][0]
    if s <= 0:
        return None
    a = s / (len(inside) - 1)
    gs, ge = inside[0][0] - (T - R), T - inside[-1][0]
    gs = a / 2 if gs >= 1.1 * a else gs
    ge = a / 2 if ge >= 1.1 * a else ge
    if inc > 0 and inside[0][1] >= 0:
        gs = min(gs, s * inside[0][1] / inc)
    return inc * (s + gs + ge) / s / R


def grid(rows, step=30):
    ts = [r.ts.timestamp() for r in rows]
    lo, hi = math.ceil(min(ts) / step) * step, math.floor(max(ts) / step) * step
    return list(range(int(lo), int(hi) + 1, step))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counter_rate_by_instance(spark, data_root, folder):
    df = spark.read.parquet(os.path.join(data_root, folder, "metric_samples.parquet"))
    rows = df.collect()
    series = series_samples([r for r in rows if r.metric == M.REQUESTS_COUNT])
    expected = defaultdict(float)
    for T in grid(rows):
        for (metric, labels), samples in series.items():
            r = rate(samples, T, 60)
            if r is not None:
                expected[(T, dict(labels).get("instance"))] += r
    got = {
        (int(r.eval_ts.timestamp()), r.group_labels.get("instance")): r.rate
        for r in M.counter_rate(df, M.REQUESTS_COUNT, None, 60, ["instance"], M.grid_of(df)).collect()
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-9 * max(1.0, abs(v)), k


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_search_quantile(spark, data_root, folder):
    df = spark.read.parquet(os.path.join(data_root, folder, "metric_samples.parquet"))
    rows = df.collect()
    series = series_samples([r for r in rows if r.metric == M.REQUESTS_BUCKET and (r.labels.get("uri") or "").startswith("/search")])
    expected = {}
    for T in grid(rows):
        per_le = defaultdict(float)
        seen = set()
        for (metric, labels), samples in series.items():
            r = rate(samples, T, 300)
            if r is not None:
                le = dict(labels)["le"]
                per_le[le] += r
                seen.add(le)
        if "+Inf" not in seen:
            continue
        bounds = sorted(seen, key=lambda le: math.inf if le == "+Inf" else float(le))
        values, running = [], -math.inf
        for le in bounds:
            running = max(running, per_le[le])
            values.append(running)
        total = values[-1]
        if total <= 0:
            continue
        rank = 0.95 * total
        for i, (le, v) in enumerate(zip(bounds, values)):
            if v >= rank:
                if le == "+Inf":
                    expected[T] = max(float(b) for b in bounds if b != "+Inf")
                else:
                    lower = float(bounds[i - 1]) if i else 0.0
                    below = values[i - 1] if i else 0.0
                    expected[T] = lower + (float(le) - lower) * (rank - below) / (v - below)
                break
    got = {int(r.eval_ts.timestamp()): r.quantile for r in M.histogram_quantile(df, 0.95, "/search.*", M.grid_of(df)).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-9, k
