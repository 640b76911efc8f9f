"""Class filters, keyed sampling, rebalancing and splits.

Random choices use ``functions.draws.keyed_uniform`` over caller-supplied key
columns. ``with_copy_number`` tells identical copies of a row apart by a number
instead of their place in a file, so every copy gets its own draw, and the same
seed keeps the same rows however the table is written or partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresponse.constants import SAMPLE_SALT, SPLIT_SALT
from adresponse.functions.draws import keyed_uniform
from adresponse.operators.ranking import running_totals

COPY_KEY = ["impression_id", "received_at", "copy"]


#: Numbers written out at once for a row that stands for many copies.
NUMBERS_AT_ONCE = 10_000


def with_numbers(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Each row once for every whole number from ``first`` to ``last`` (at
    least ``first``), in column ``name``."""
    return (df.withColumn("_from", F.explode(F.sequence(first, last, F.lit(NUMBERS_AT_ONCE).cast("long"))))
            .withColumn(name, F.explode(F.sequence("_from", F.least(F.col("_from") + NUMBERS_AT_ONCE - 1, last))))
            .drop("_from"))


#: 64-bit words of the table that tells keys apart which occur once.
FILTER_WORDS = 1 << 20


def with_possible_copies(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """``df`` with a column ``_repeated``: false for most rows that have no
    equal row (with ``key``: none with an equal key), true for all others.

    Equal rows have equal keys. Only hashes of the keys are shuffled, and those
    that occur more than once set bits in a table of at most ``FILTER_WORDS``
    rows, which is small enough to broadcast whatever the data. With very many
    repeated keys more rows count as repeated, never fewer.
    """
    keyed = df.withColumn("_key", F.xxhash64(*(key or [c for c in COPY_KEY if c in df.columns] or df.columns)))
    word, bit = F.pmod("_key", F.lit(FILTER_WORDS)), F.pmod(F.shiftright("_key", 40), F.lit(64)).cast("int")
    repeated = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bits = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    marked = keyed.withColumn("_place", word).join(F.broadcast(bits), F.col("_place") == F.col("_word"), "left")
    return marked.withColumn("_repeated", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_key", "_place", "_word", "_bits")


def with_copy_number(df: DataFrame) -> DataFrame:
    """``df`` with a column ``copy`` that numbers equal rows from 1.

    Rows that have no equal pass as they are. Possible copies are counted, with
    partial counts on the map side, and written out again from their count, so
    they are never gathered.
    """
    marked = with_possible_copies(df)
    alone = marked.where("NOT _repeated").drop("_repeated").withColumn("copy", F.lit(1).cast("long"))
    counted = marked.where("_repeated").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return alone.unionByName(with_numbers(counted, "copy", F.lit(1).cast("long"), F.col("_copies")).drop("_copies"))


def _salt(purpose: str, seed: int) -> str:
    return purpose if seed == 0 else f"{purpose}{seed}"


def filter_by_label(df: DataFrame, value: bool = True, label: str = "label") -> DataFrame:
    """Rows whose label equals ``value``; a NULL label is in neither class."""
    return df.where(F.col(label) == F.lit(value))


def sample_draw(seed: int, key: list[str]) -> Column:
    return keyed_uniform(_salt(SAMPLE_SALT, seed), seed, *key)


def split_draw(seed: int, key: list[str]) -> Column:
    return keyed_uniform(_salt(SPLIT_SALT, seed), seed, *key)


def sample_rows(df: DataFrame, fraction: float, seed: int = 0, key: list[str] = COPY_KEY) -> DataFrame:
    """Bernoulli sample: each row kept independently with ``fraction``."""
    return df.where(sample_draw(seed, key) < F.lit(float(fraction)))


def rebalance_classes(df: DataFrame, negative_fraction: float = 0.035, seed: int = 0,
                      key: list[str] = COPY_KEY, label: str = "label") -> DataFrame:
    """Every positive row and a ``negative_fraction`` Bernoulli sample of the
    negatives, as one filter (the union of both classes); NULL labels drop."""
    y = F.col(label).cast("boolean")
    keep = y | (~y & (sample_draw(seed, key) < F.lit(float(negative_fraction))))
    return df.where(F.coalesce(keep, F.lit(False)))


def split_part(seed: int = 0, train_weight: float = 0.8, key: list[str] = COPY_KEY) -> Column:
    """'train' with probability ``train_weight``, else 'test'; independent of
    the sampling draw."""
    return F.when(split_draw(seed, key) < F.lit(float(train_weight)), F.lit("train")).otherwise(F.lit("test"))


def random_split(df: DataFrame, seed: int = 0, weights: tuple[float, float] = (0.8, 0.2),
                 key: list[str] = COPY_KEY) -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) frames covering ``df``."""
    w = weights[0] / (weights[0] + weights[1])
    u = split_draw(seed, key)
    return df.where(u < F.lit(w)), df.where(u >= F.lit(w))


def first_periods(df: DataFrame, period: Column, n: int) -> DataFrame:
    """The rows of the earliest periods that together hold at least ``n`` rows
    (all rows if there are fewer). NULL is the first period."""
    counts = df.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("rows"))
    # one row for each period, whatever the number of rows
    before = F.sum("rows").over(Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1))
    last = (counts.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < n)
            .agg(F.max("period")).scalar())
    return df.where(period.isNull() | (period <= last))


def ordered_split(df: DataFrame, order: list[Column], period: Column, n_train: int = 500_000,
                  n_test: int = 500_000) -> DataFrame:
    """Number rows from 1 in ``order`` and keep the first ``n_train`` as
    'train' and the next ``n_test`` as 'test' (columns ``row_number``,
    ``part``).

    ``period`` is a coarser form of the leading order column, such as its minute:
    only rows of the periods that the split reaches are sorted, each period on
    its own. Equal rows are counted and numbered from their count, never gathered.
    """
    wanted = n_train + n_test
    distinct = first_periods(df, period, wanted).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = running_totals(distinct, period, [*order, *df.columns], {"_before": "_copies"})
    last = F.least(F.col("_before") + F.col("_copies"), F.lit(wanted))
    return (with_numbers(numbered.where(F.col("_before") < wanted), "row_number", F.col("_before") + 1, last)
            .withColumn("part", F.when(F.col("row_number") <= n_train, "train").otherwise("test"))
            .drop("_copies", "_before"))


def ordered_parts(df: DataFrame, order: list[Column], period: Column, n_train: int = 500_000,
                  n_test: int = 500_000) -> DataFrame:
    """The rows of ``ordered_split`` with their ``part``, but without numbers.

    Only the periods in which a part ends are sorted, two at most. All other rows
    follow from their period and are not shuffled.
    """
    counts = df.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("rows"))
    # one row for each period, whatever the number of rows
    upto = F.sum("rows").over(Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.select("period", (upto - F.col("rows")).alias("before"), upto.alias("upto"))
    ends = [F.lit(n_train), F.lit(n_train + n_test)]
    cut = [(F.col("before") < end) & (F.col("upto") > end) for end in ends]
    whole = [F.max(F.when(F.col("upto") <= end, F.struct("period"))).alias(f"whole_{k}") for k, end in enumerate(ends)]
    last = placed.agg(*whole).first()
    place = F.struct(period.alias("period"))

    def within(end) -> Column:
        return F.lit(False) if end is None else place <= F.struct(F.lit(end["period"]).cast(counts.schema["period"].dataType).alias("period"))

    split = placed.where(cut[0] | cut[1]).collect()  # at most two
    apart = [period.eqNullSafe(F.lit(r["period"])) for r in split]
    part = F.when(within(last["whole_0"]), "train").when(within(last["whole_1"]), "test")
    for is_cut in apart:
        part = F.when(~is_cut, part)
    out = df.withColumn("part", part).where("part IS NOT NULL")
    for r, is_cut in zip(split, apart):
        trains = max(0, n_train - r["before"])
        out = out.unionByName(ordered_split(df.where(is_cut), order, period, trains, n_train + n_test - r["before"] - trains).drop("row_number"))
    return out
