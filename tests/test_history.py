"""What is known of a user at a moment, against brute force."""

import datetime as dt
import random

from adresponse.operators.dedupe import latest_versions
from adresponse.operators.history import user_history

SCHEMA = "impression_id long, ts timestamp_ntz, received_at timestamp_ntz, user string, label boolean, extra string"


def at(minutes):
    return dt.datetime(2026, 10, 5) + dt.timedelta(minutes=minutes)


def brute(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or r[2] > latest[r[0]][2]:
            latest[r[0]] = r
    out = {}
    for i, ts, _, user, _, _ in latest.values():
        known = [r for r in rows if user is not None and r[3] == user and r[2] < ts and r[0] != i]
        out[i] = ((len({r[0] for r in known}), len({r[0] for r in known if r[4]}), max((r[1] for r in known), default=None))
                  if user is not None else (None, None, None))
    return out


def made_up_rows(rng, n, clocks_agree):
    rows = []
    for i in range(n):
        ts = rng.randint(0, 600)
        for _ in range(rng.choice([1, 1, 2, 4])):
            received = ts + rng.choice([0, 1, 30, 300]) if clocks_agree else rng.randint(0, 700)
            rows.append((i, at(ts if clocks_agree else rng.randint(0, 600)), at(received), rng.choice(["hot", "hot", "Hot", "hot ", "", "b", None]),
                         rng.choice([True, False, None]), "x"))
    seen, distinct = set(), []
    for r in rows:  # rows of equal key and arrival are copies
        if (r[0], r[2]) not in seen:
            seen.add((r[0], r[2]))
            distinct.append(r)
    return distinct + rng.sample(distinct, n // 4)


def test_history_equals_brute_force(spark):
    rng = random.Random(11)
    for clocks_agree in (True, False):
        rows = made_up_rows(rng, 250, clocks_agree)
        df = spark.createDataFrame(rows, SCHEMA).repartition(7)
        out = {r[0]: tuple(r)[1:] for r in user_history(latest_versions(df), df).collect()}
        assert out == brute(rows)


def test_users_with_many_facts_are_cut_into_hours(spark):
    rows = made_up_rows(random.Random(5), 150, False)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = {r[0]: tuple(r)[1:] for r in user_history(latest_versions(df), df, busy=20).collect()}
    assert out == brute(rows)


def test_history_of_an_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert user_history(latest_versions(df), df).count() == 0
