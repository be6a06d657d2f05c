"""Exact ranks and quantiles within groups, without a window over a whole group.

A window ``PARTITION BY segment ORDER BY value`` puts every customer of a
segment into one task. Here the work is split instead:

1. **Histogram.** Rows are counted per ``(group, value)`` with partial
   aggregation, so a value shared by millions of rows (``F = 1``) becomes one
   row before any shuffle.
2. **Buckets.** Each distinct value gets a bucket from a monotone function of
   the value, ``floor(sign(v) * ln(1 + |v|) * RESOLUTION)``. Equal values always
   share a bucket and buckets follow value order, so a running count inside a
   ``(group, bucket)`` window plus the count of all earlier buckets is the exact
   number of smaller values. A bucket spans a relative value range of about
   0.1 %, which bounds the distinct values it can hold for integer-valued
   inputs (days, counts, money in fixed decimal units).
3. **Offsets.** Bucket totals are small (at most a few hundred thousand
   buckets per group over the whole double range) and their running sum per
   group is the offset of each bucket.

From the exact number of smaller values (``below``) and of equal values
(``n_at``) follow the tie-averaged percentile rank and any order statistic.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per unit of ln(1 + |v|): a bucket covers ~0.1 % of relative range.
RESOLUTION = 1024.0

_BUCKET = "_value_bucket"


def value_bucket(value: Column) -> Column:
    """Monotone (non-decreasing) coarse key of a numeric value."""
    x = value.cast("double")
    return F.floor(F.signum(x) * F.log1p(F.abs(x)) * F.lit(RESOLUTION)).cast("bigint")


def value_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per group and distinct non-NULL value.

    Columns: the keys, ``value``, ``n_at`` (rows with that value), ``below``
    (rows of the group with a smaller value) and ``n`` (rows of the group with
    a non-NULL value). Keys must not be NULL.
    """
    keys = list(keys)
    v = F.col(value)
    counted = (
        df.where(v.isNotNull())
        .groupBy(*keys, value_bucket(v).alias(_BUCKET), v.alias(value))
        .agg(F.count(F.lit(1)).alias("n_at"))
    )
    in_bucket = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counted = counted.withColumn(
        "_below_in_bucket", F.coalesce(F.sum("n_at").over(in_bucket), F.lit(0)).cast("bigint")
    )
    totals = counted.groupBy(*keys, _BUCKET).agg(F.sum("n_at").alias("_bucket_n"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        _BUCKET,
        F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0)).cast("bigint").alias("_offset"),
        F.sum("_bucket_n").over(Window.partitionBy(*keys)).cast("bigint").alias("n"),
    )
    return counted.join(offsets, [*keys, _BUCKET]).select(
        *keys,
        value,
        "n_at",
        (F.col("_offset") + F.col("_below_in_bucket")).alias("below"),
        "n",
    )


def average_rank_pct(hist: DataFrame) -> Column:
    """Tie-averaged 1-based rank divided by the group size, from a histogram row.

    Tied values share the mean of their ranks: ``[1, 1, 2, 3, 3]`` gives
    ``.3 .3 .6 .9 .9``. Numerator and denominator are exact integers, so the
    single division is correctly rounded.
    """
    num = F.lit(2) * F.col("below") + F.col("n_at") + F.lit(1)
    return num.cast("double") / (F.lit(2) * F.col("n")).cast("double")


def rank_table(
    df: DataFrame, keys: Sequence[str], value: str, out: str, min_group: int = 1
) -> DataFrame:
    """Tie-averaged percentile rank per group and distinct value, ready to join.

    Columns: ``_rank_<key>`` for each key, ``_rank_value`` and ``out`` (NULL for
    groups with fewer than ``min_group`` non-NULL values).
    """
    hist = value_histogram(df, keys, value)
    return hist.select(
        *[F.col(k).alias(f"_rank_{k}") for k in keys],
        F.col(value).alias("_rank_value"),
        F.when(F.col("n") >= min_group, average_rank_pct(hist)).alias(out),
    )


def join_rank(df: DataFrame, ranks: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Attach a :func:`rank_table` to the rows it was built from."""
    cond = [F.col(k) == F.col(f"_rank_{k}") for k in keys]
    cond.append(F.col(value) == F.col("_rank_value"))
    return df.join(ranks, cond, "left").select(*df.columns, out)


def tie_averaged_pct(
    df: DataFrame, keys: Sequence[str], value: str, out: str, min_group: int = 1
) -> DataFrame:
    """Add ``out``: the tie-averaged percentile rank of ``value`` within ``keys``.

    Rows with a NULL value, and all rows of groups with fewer than ``min_group``
    non-NULL values, get NULL.
    """
    return join_rank(df, rank_table(df, keys, value, out, min_group), keys, value, out)


def _as_fraction(level: float) -> Fraction:
    return Fraction(str(level))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    units: str,
    levels: Sequence[float],
    scale: int | float | str = 1,
) -> DataFrame:
    """Linearly interpolated quantiles of an integer-valued column per group.

    For level q with the group's values sorted as x0..x(n-1) and h = q (n - 1),
    the quantile is x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h]).
    ``units`` holds integers (days, counts, money in 1/scale units); the result
    is divided by ``scale`` (a number, or the name of a column that is constant
    within each group). h is formed from q as an exact fraction and the result
    is a single rounded division, so 0.6 over 100..500 gives exactly 340.

    Returns one row per group and level: the keys, ``level`` (double), ``value``
    (double) and ``n``.
    """
    keys = list(keys)
    hist = value_histogram(df, keys, units)
    x = F.col(units)
    start = F.col("below")
    stop = F.col("below") + F.col("n_at")
    picks = []
    parts = []
    for i, level in enumerate(levels):
        q = _as_fraction(level)
        scaled = F.lit(q.numerator) * (F.col("n") - F.lit(1))
        k0 = F.floor(scaled / F.lit(q.denominator)).cast("bigint")
        k1 = k0 + F.lit(1)
        picks += [
            F.max(F.when((start <= k0) & (k0 < stop), x)).alias(f"_x0_{i}"),
            F.max(F.when((start <= k1) & (k1 < stop), x)).alias(f"_x1_{i}"),
        ]
        parts.append((i, float(level), q))
    if isinstance(scale, str):
        scales = df.groupBy(*keys).agg(F.max(scale).cast("double").alias("_scale"))
        hist = hist.join(scales, keys)
        scale_value = F.max("_scale")
    else:
        scale_value = F.lit(float(scale))
    picked = hist.groupBy(*keys).agg(F.max("n").alias("n"), scale_value.alias("_scale"), *picks)
    rows = []
    for i, level, q in parts:
        rem = (F.lit(q.numerator) * (F.col("n") - F.lit(1))) % F.lit(q.denominator)
        x0 = F.col(f"_x0_{i}")
        x1 = F.coalesce(F.col(f"_x1_{i}"), x0)
        step = rem * (x1 - x0)
        numerator = x0 * F.lit(q.denominator) + step
        # A quantile that is one of the values is divided as that value is.
        value = F.when(step == 0, x0.cast("double") / F.col("_scale")).otherwise(
            numerator.cast("double") / (F.lit(float(q.denominator)) * F.col("_scale"))
        )
        rows.append(F.struct(F.lit(level).alias("level"), value.alias("value")))
    return picked.select(*keys, "n", F.explode(F.array(*rows)).alias("_q")).select(
        *keys, F.col("_q.level").alias("level"), F.col("_q.value").alias("value"), "n"
    )


def ordered_positions(
    df: DataFrame, order: Sequence[tuple[str, bool]], out: str = "position"
) -> DataFrame:
    """1-based positions of all rows under a lexicographic order of numeric,
    non-NULL columns, given as ``(column, ascending)`` pairs that break every tie.

    A row's position is one plus, for each sort column, the number of rows that
    tie with it on the earlier columns and come before it on this one. Each term
    is the ``below`` count of a :func:`value_histogram` keyed by the earlier
    columns, so no window ever holds a whole tie group (for example every
    customer with zero spend).
    """
    work = df.select(
        "*",
        *[
            (F.col(c) if ascending else -F.col(c)).alias(f"_pos_key_{i}")
            for i, (c, ascending) in enumerate(order)
        ],
    )
    keyed = work
    terms = []
    for i in range(len(order)):
        prefix = [f"_pos_key_{j}" for j in range(i)]
        value = f"_pos_key_{i}"
        hist = value_histogram(work, prefix, value).select(
            *[F.col(k).alias(f"_h{i}_{k}") for k in prefix],
            F.col(value).alias(f"_h{i}_value"),
            F.col("below").alias(f"_below_{i}"),
        )
        cond = [F.col(k) == F.col(f"_h{i}_{k}") for k in prefix]
        cond.append(F.col(value) == F.col(f"_h{i}_value"))
        joined_cond = cond[0]
        for c in cond[1:]:
            joined_cond = joined_cond & c
        keyed = keyed.join(hist, joined_cond, "left")
        terms.append(F.coalesce(F.col(f"_below_{i}"), F.lit(0)))
    position = F.lit(1)
    for t in terms:
        position = position + t
    return keyed.select(*df.columns, position.cast("int").alias(out))
