"""Global order at scale: running totals, user index, top-k.

A sum over one global order must not pass through a single task. The rows are
cut into buckets by a coarse form of their place in the order, each bucket is
summed on its own, and the totals of the buckets before it are added. A bucket
follows from the row alone, so a repeated task finds every row where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresponse.operators.validation import require_columns


def running_totals(df: DataFrame, bucket: Column, order: list[Column], values: dict[str, str],
                   groups: list[str] | None = None, largest: dict[str, str] | None = None) -> DataFrame:
    """Add, per row, the totals of each value column over all rows strictly
    before it in ``order``. ``values`` maps output name to input column, and
    ``largest`` does so for columns whose maximum is wanted (NULL before the
    first value). Totals start anew in each of ``groups``.

    ``bucket`` is an expression over the row that never falls along the order,
    such as the hour of a timestamp. Choose it so that a bucket's rows suit one
    task and there are far fewer buckets than rows. The order should be total
    (add a tie-breaker): the relative order of equal rows is arbitrary.
    """
    groups, largest = groups or [], largest or {}
    combine = {out: (F.sum, source) for out, source in values.items()} | {
        out: (F.max, source) for out, source in largest.items()}

    def over(window, name: str = "{}") -> list[Column]:
        found = {out: f(source if name == "{}" else name.format(out)).over(window) for out, (f, source) in combine.items()}
        return [found[out] if out in largest else F.coalesce(found[out], F.lit(0)) for out in combine]

    # One key for the window and the join: rows are shuffled once for both. A
    # struct is never NULL, and NULLs inside it are equal.
    rows = df.select(F.struct(*groups, bucket.alias("_bucket")).alias("_place"), *[c for c in df.columns if c not in groups])
    in_place = Window.partitionBy("_place").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = rows.select("*", *[c.alias(f"_own_{out}") for c, out in zip(over(in_place), combine)])
    # one row for each bucket
    totals = rows.groupBy(F.col("_place").alias("_of")).agg(*[
        f(source).alias(f"_total_{out}") for out, (f, source) in combine.items()])
    earlier = Window.partitionBy(*[F.col("_of")[g] for g in groups]).orderBy(F.col("_of")["_bucket"]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_of", *[c.alias(f"_earlier_{out}") for c, out in zip(over(earlier, "_total_{}"), combine)])

    def joined(out: str) -> Column:
        parts = F.col(f"_own_{out}"), F.col(f"_earlier_{out}")
        return (F.greatest(*parts) if out in largest else parts[0] + parts[1]).alias(out)

    kept = [F.col("_place")[c].alias(c) if c in groups else F.col(c) for c in df.columns]
    return own.join(offsets, F.col("_place") == F.col("_of")).select(*kept, *map(joined, combine))


def user_counts(df: DataFrame, user_col: str = "user") -> DataFrame:
    """Rows per non-NULL user (partial aggregation absorbs hot users)."""
    require_columns(df, [user_col], "user table")
    return (df.where(F.col(user_col).isNotNull())
            .groupBy(F.col(user_col).alias("user"))
            .agg(F.count(F.lit(1)).alias("n")))


#: Names at which the users of one count are cut into buckets: 2 ** CUT_STEPS - 1 of them.
CUT_STEPS = 12


def name_bucket(name: Column, cuts: Column) -> Column:
    """How many of the sorted ``cuts`` are at most ``name``, by halving."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(CUT_STEPS))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(name >= F.get(cuts, at + step - 1), step).otherwise(0))


def index_users(df: DataFrame, user_col: str = "user") -> DataFrame:
    """``(user, n, user_index)``: 0 for the most frequent user, ties broken by
    user in code-point order, indices without gaps."""
    counts = user_counts(df, user_col).withColumn("_one", F.lit(1))
    # Most users have few rows, so the users of one count are cut again between
    # names. The names with the smallest hashes are a fixed sample of all.
    sample = counts.select("user").orderBy(F.xxhash64("user"), "user").limit((1 << CUT_STEPS) - 1)
    cuts = sample.agg(F.array_sort(F.collect_list("user"))).scalar()
    ranked = running_totals(counts.withColumn("_cuts", cuts), F.struct(-F.col("n"), name_bucket(F.col("user"), F.col("_cuts"))),
                            [F.col("n").desc(), F.col("user").asc()], {"user_index": "_one"})
    return ranked.select("user", "n", F.col("user_index").cast("int").alias("user_index"))


# Users holding at least 1/HOT_USERS_MAX of the counted rows are "hot". There are
# at most HOT_USERS_MAX of them whatever the data, so they can be broadcast.
HOT_USERS_MAX = 10_000
HOT_SPREAD = 1024


def apply_user_index(df: DataFrame, index: DataFrame, user_col: str = "user",
                     out_col: str = "user", unseen: str = "size", hot_max: int = HOT_USERS_MAX) -> DataFrame:
    """Replace ``user_col`` by its index (as ``out_col``). A user missing from
    the index gets the index size; a NULL user stays NULL.

    Hot users (a bounded set) are resolved by a broadcast join, all others by a
    join on the user, whose strategy is left to Spark. In that join, rows of hot
    users and of NULL carry spread keys that match nothing, so no task receives
    all of one user's rows.
    """
    require_columns(df, [user_col], "rows to index")
    require_columns(index, ["user", "n", "user_index"], "user index")
    sizes = index.agg(F.struct(F.count(F.lit(1)).cast("int").alias("users"),
                               F.ceil(F.sum("n") / hot_max).alias("hot"))).scalar()
    missing = sizes["users"] if unseen == "size" else F.lit(None).cast("int")
    threshold = sizes["hot"]
    hot = index.where(F.col("n") >= threshold).select(
        F.col("user").alias("_hot_user"), F.col("user_index").alias("_hot_value"))
    cold = index.where(F.col("n") < threshold).select(
        F.lit(False).alias("_cold_apart"), F.col("user").alias("_cold_key"),
        F.col("user_index").alias("_cold_value"))
    with_hot = df.join(F.broadcast(hot), F.col(user_col) == F.col("_hot_user"), "left")
    apart = F.col("_hot_value").isNotNull() | F.col(user_col).isNull()
    # the random part also spreads identical copies; these rows match nothing,
    # so where a retried task sends them cannot change the result
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.rand(17)), F.lit(HOT_SPREAD)).cast("string")
    keyed = with_hot.withColumn("_apart", apart).withColumn(
        "_key", F.when(apart, spread).otherwise(F.col(user_col)))
    joined = keyed.join(
        cold, (F.col("_apart") == F.col("_cold_apart")) & (F.col("_key") == F.col("_cold_key")), "left")
    code = F.when(F.col(user_col).isNotNull(), F.coalesce("_hot_value", "_cold_value", missing))
    return joined.withColumn(out_col, code).drop(
        "_hot_user", "_hot_value", "_apart", "_key", "_cold_apart", "_cold_key", "_cold_value")


def top_users(df: DataFrame, k: int = 100, user_col: str = "user", label_col: str = "label") -> DataFrame:
    """The ``k`` users with most rows: rank, user, n, clicks, click_rate.

    Counting is a partial aggregation; the top-k is a bounded take-ordered
    step, so no global sort of all users happens.
    """
    require_columns(df, [user_col, label_col], "impressions")
    counts = (df.where(F.col(user_col).isNotNull())
              .groupBy(F.col(user_col).alias("user"))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col(label_col)).alias("clicks")))
    top = counts.orderBy(F.col("n").desc(), F.col("user").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("user").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user", "n",
                      F.col("clicks").cast("long").alias("clicks"),
                      (F.col("clicks") / F.col("n")).alias("click_rate"))
