"""Keyed sampling and splits, global running totals."""

import random

from pyspark.sql import functions as F

from adresponse.operators import sampling as S
from adresponse.operators.ranking import index_users, name_bucket, running_totals


def rows(spark, n=20000, parts=4):
    data = [(i % 7 == 0, i // 2, i % 2) for i in range(n)]
    return S.with_copy_number(spark.createDataFrame(
        data, "label boolean, impression_id long, received_at long").repartition(parts))


def test_sample_same_rows_under_any_partitioning(spark):
    a = S.sample_rows(rows(spark, parts=3), 0.1, seed=5).select("impression_id", "received_at", "copy")
    b = S.sample_rows(rows(spark, parts=11), 0.1, seed=5).select("impression_id", "received_at", "copy")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    assert abs(n - 2000) < 5 * (20000 * 0.1 * 0.9) ** 0.5


def test_identical_copies_are_drawn_independently(spark):
    df = S.with_copy_number(spark.createDataFrame([(False, 1, 2)] * 3000, "label boolean, impression_id long, received_at long"))
    assert df.select("copy").distinct().count() == 3000
    kept = S.sample_rows(df, 0.2).count()
    assert 450 < kept < 750


def test_only_possible_copies_are_gathered(spark):
    df = spark.range(20000).selectExpr("id AS impression_id", "id % 9 AS received_at", "id % 7 = 0 AS label")
    copied = df.where("impression_id < 50")
    marked = S.with_possible_copies(df.union(copied).union(copied))
    assert marked.where("_repeated AND impression_id < 50").count() == 150
    assert marked.where("_repeated").count() < 200
    assert S.with_copy_number(df.union(copied).union(copied)).groupBy("copy").count().orderBy("copy").collect() == [(1, 20000), (2, 50), (3, 50)]


def test_samples_do_not_depend_on_files(spark, data_root, tmp_path):
    from adresponse.plans import sampling

    spark.read.parquet(f"{data_root}/sf0.001/impressions.parquet").repartition(5).write.parquet(
        str(tmp_path / "moved" / "impressions.parquet"))
    for job in (sampling.sample_rows, sampling.rebalance_classes, sampling.random_split):
        a, b = job(spark, f"{data_root}/sf0.001"), job(spark, str(tmp_path / "moved"))
        assert a.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rebalance_and_split(spark):
    df = rows(spark)
    kept = S.rebalance_classes(df, 0.035, seed=1)
    assert kept.where("label").count() == df.where("label").count()
    train, test = S.random_split(df, seed=1)
    assert train.count() + test.count() == df.count()
    assert train.join(test, ["impression_id", "received_at", "copy"]).count() == 0


def test_running_totals_match_brute_force(spark):
    random.seed(3)
    data = [(random.choice([1, 1, 1, 2, 3, 50]), random.randint(0, 3), i) for i in range(3000)]
    df = spark.createDataFrame(data, "k int, v int, id long")
    out = running_totals(df, F.floor(F.col("k") / 2), [F.col("k"), F.col("id")], {"before": "v"}).collect()
    ordered = sorted(data, key=lambda r: (r[0], r[2]))
    expect, acc = {}, 0
    for k, v, i in ordered:
        expect[i] = acc
        acc += v
    assert {r.id: r.before for r in out} == expect


def test_ordered_split_numbers_every_copy(spark):
    data = [(5, 1)] * 400 + [(i // 3, i % 3) for i in range(60)] + [(None, 7)]
    df = spark.createDataFrame(data, "at long, id long").repartition(4)
    out = S.ordered_split(df, [F.col("at"), F.col("id")], F.floor(F.col("at") / 4), 100, 200).collect()
    ordered = sorted(data, key=lambda r: (r[0] is not None, r))[:300]
    assert [(r["at"], r.id) for r in sorted(out, key=lambda r: r.row_number)] == ordered
    assert sorted(r.row_number for r in out) == list(range(1, 301))
    assert all(r.part == ("train" if r.row_number <= 100 else "test") for r in out)


def test_index_users_ties_and_gaps(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), ("",)], "user string")
    got = {r.user: r.user_index for r in index_users(df).collect()}
    assert got == {"c": 0, "": 1, "a": 2, "b": 3}


def test_users_that_share_a_prefix_spread_over_many_buckets(spark):
    names = spark.range(100_000).select(F.format_string("user-%08d", "id").alias("user"))
    cuts = names.where("xxhash64(user) % 25 = 0").agg(F.array_sort(F.collect_list("user")).alias("cuts"))
    placed = names.crossJoin(cuts).select("user", name_bucket(F.col("user"), F.col("cuts")).alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("user").alias("first")).orderBy("bucket").collect()
    assert len(sizes) > 3000 and max(r.n for r in sizes) < 1000
    assert [r["first"] for r in sizes] == sorted(r["first"] for r in sizes)
    index = index_users(names).where("user IN ('user-00000000', 'user-00077777', 'user-00099999')")
    assert sorted(r.user_index for r in index.collect()) == [0, 77777, 99999]


def test_user_index_join_with_hot_users(spark):
    from pyspark.sql import Row
    from pyspark.sql import functions as F

    from adresponse.operators.ranking import apply_user_index

    # one user holds a third of the rows, the rest are spread over many users
    rows = [("hot", i) for i in range(3000)] + [(f"u{i % 700}", i) for i in range(6000)] + [(None, 1), ("new", 2)]
    df = spark.createDataFrame(rows, "user string, i long").repartition(6)
    fit = df.where(F.col("user") != "new")
    index = index_users(fit)
    split = apply_user_index(df, index, out_col="code", hot_max=50)
    codes = {r.user: r.user_index for r in index.collect()}
    assert sorted(map(repr, split.collect())) == sorted(
        repr(Row(user=u, i=i, code=None if u is None else codes.get(u, len(codes)))) for u, i in rows)
    got = {r.user: r.code for r in split.where("user IN ('hot', 'new') OR user IS NULL").collect()}
    assert got["hot"] == 0 and got["new"] == index.count() and got[None] is None
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_missing_user_column_fails_instead_of_indexing_the_session_user(spark):
    import pytest

    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        index_users(df)


def test_parts_without_numbers_equal_the_ordered_split(spark):
    rows = [(i // 4, i % 3, f"row {i}") for i in range(40)] + [(3, 0, "copy")] * 6 + [(None, 1, "first")] * 2
    df = spark.createDataFrame(rows, "t int, id int, text string").repartition(4)
    order, period = [F.col("t"), F.col("id")], F.floor(F.col("t") / 3)
    for n_train, n_test in [(0, 0), (0, 20), (1, 1), (2, 0), (11, 2), (14, 34), (20, 28), (24, 100), (48, 0), (100, 5)]:
        expected = S.ordered_split(df, order, period, n_train, n_test).drop("row_number")
        out = S.ordered_parts(df, order, period, n_train, n_test)
        assert sorted(map(str, out.collect())) == sorted(map(str, expected.collect()))
