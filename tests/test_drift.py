"""Weekly drift of feature distributions: brute force and the laws it follows."""

import datetime as dt
import random

import pytest

from adresponse.operators.drift import weekly_drift

NAMES = ["code", "amount", "constant", "jump"]


def made_up_rows(rng, n=600):
    """Four weeks of rows, none in the second of them."""
    rows = []
    for _ in range(n):
        week = rng.choice([0, 2, 3])
        ts = dt.datetime(2026, 10, 5) + dt.timedelta(days=7 * week + rng.randint(0, 6), hours=rng.randint(0, 23))
        rows.append((ts, [float(rng.randint(0, 3 + week)), rng.gauss(week, 1e3), 7.0, float(week * 10 + rng.randint(0, 5))]))
    return rows


def brute(rows):
    weeks = {}
    for ts, features in rows:
        weeks.setdefault(ts.date() - dt.timedelta(days=ts.weekday()), []).append(features)
    order = sorted(weeks)
    out = {}
    for before, now in zip(order, order[1:]):
        for k, name in enumerate(NAMES):
            a, b = ([f[k] for f in weeks[w]] for w in (before, now))
            out[now, name] = (len(b), max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b}))
    return out


def drift(spark, rows):
    df = spark.createDataFrame(rows, "ts timestamp_ntz, features array<double>")
    return {(r.week_start, r.feature): (r.n, r.drift) for r in weekly_drift(df, NAMES).collect()}


def test_drift_equals_brute_force_and_follows_its_laws(spark):
    rows = made_up_rows(random.Random(3))
    out, expected = drift(spark, rows), brute(rows)
    assert out.keys() == expected.keys() and len(out) == 2 * len(NAMES)
    for key, (n, value) in expected.items():
        assert out[key] == (n, pytest.approx(value, abs=1e-12))
        assert 0 <= out[key][1] <= 1
        if key[1] == "constant":
            assert out[key][1] == 0
        if key[1] == "jump":
            assert out[key][1] == 1
    assert drift(spark, rows * 2) == {key: (2 * n, value) for key, (n, value) in out.items()}


def test_one_week_has_nothing_to_compare_with(spark):
    assert drift(spark, [(dt.datetime(2026, 10, 5), [1.0] * 4)]) == {}
