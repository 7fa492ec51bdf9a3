"""Distributed statistics: exact and approximate group quantiles, ratios.

``exact_quantiles`` gives the same values as Spark's ``percentile`` (linear
interpolation between closest ranks) without holding a group in one task.
``percentile`` keeps every distinct value of a group in one hash map on one
executor, so one sector holding a third of all company-months would have to
fit in one task's memory.  Here the values are instead cut into value ranges
per group with ``percentile_approx`` (a bounded sketch), counted per range
with ordinary partial aggregation, and only the few ranges that contain a
wanted rank are ranked exactly, each holding about 1/grid of its group.
Groups of at most ``hash_limit`` values, whose hash map is small, take the
one-pass ``percentile`` aggregate instead; when no group is larger, the
ranking branch reads an empty input and adaptive execution drops it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str],
                    grid: int = 64, hash_limit: int = 200_000) -> DataFrame:
    """Per group of ``keys``, the ``probs`` quantiles of the non-null ``value``.

    Returns one row per group with at least one value, columns ``keys`` then
    ``names`` (doubles), interpolated as ``percentile`` does.
    """
    keys = list(keys)
    vals = (df.select(*keys, F.col(value).cast("double").alias("_v"))
              .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    small = vals.join(sizes.where(F.col("_n") <= hash_limit).select(*keys), keys, "left_semi")
    large = vals.join(sizes.where(F.col("_n") > hash_limit).select(*keys), keys, "left_semi")
    one_pass = small.groupBy(*keys).agg(F.percentile("_v", list(probs)).alias("_q")).select(
        *keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    return one_pass.unionByName(_ranked_quantiles(large, keys, probs, names, grid))


def _ranked_quantiles(vals: DataFrame, keys: list[str], probs: Sequence[float],
                      names: Sequence[str], grid: int) -> DataFrame:
    """Exact quantiles of column ``_v`` by ranking only the value ranges that
    hold a wanted rank."""
    steps = [i / grid for i in range(1, grid)]
    # Cut points per group: a bounded sketch, grid - 1 doubles per group.
    cuts = vals.groupBy(*keys).agg(
        F.percentile_approx("_v", steps, 16 * grid).alias("_cuts"),
        F.count(F.lit(1)).alias("_n"))
    # Range of each value: the number of cut points strictly below it, so the
    # ranges are ordered like the values.  A hot group's rows are spread by
    # the skew-join split of adaptive execution, not sent to one task.
    bucketed = (vals.join(cuts.select(*keys, "_cuts"), keys)
                    .withColumn("_b", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))))
                    .drop("_cuts"))
    ranges = bucketed.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    # Wanted 1-based ranks: position q * (n - 1) lies between ranks lo and hi.
    targets = cuts.select(*keys, "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(probs)
    ])).alias("_t")).select(
        *keys, F.col("_t.qi").alias("_qi"),
        (F.col("_t.q") * (F.col("_n") - 1)).alias("_pos"))
    targets = (targets.withColumn("_lo", F.floor("_pos").cast("long") + 1)
                      .withColumn("_hi", F.ceil("_pos").cast("long") + 1))
    wanted = (targets.select(*keys, "_qi", F.col("_lo").alias("_r"), F.lit("lo").alias("_end"))
              .unionByName(targets.select(*keys, "_qi", F.col("_hi").alias("_r"), F.lit("hi").alias("_end"))))
    located = wanted.join(ranges, keys).where(
        (F.col("_r") > F.col("_off")) & (F.col("_r") <= F.col("_off") + F.col("_c")))
    # A range of one repeated value needs no ranking.
    flat = located.where(F.col("_min") == F.col("_max")).select(
        *keys, "_qi", "_end", F.col("_min").alias("_val"))
    to_rank = located.where(F.col("_min") != F.col("_max"))
    need = to_rank.select(*keys, "_b", "_off").distinct()
    in_range = Window.partitionBy(*keys, "_b").orderBy("_v")
    ranked = (bucketed.join(need, keys + ["_b"])
                      .withColumn("_r", F.col("_off") + F.row_number().over(in_range)))
    picked = (ranked.join(to_rank.select(*keys, "_b", "_r", "_qi", "_end"), keys + ["_b", "_r"])
                    .select(*keys, "_qi", "_end", F.col("_v").alias("_val")))
    ends = flat.unionByName(picked)
    per_q = (ends.groupBy(*keys, "_qi").agg(
        F.max(F.when(F.col("_end") == "lo", F.col("_val"))).alias("_lv"),
        F.max(F.when(F.col("_end") == "hi", F.col("_val"))).alias("_hv"))
        .join(targets, keys + ["_qi"]))
    frac_hi = F.col("_pos") - (F.col("_lo") - 1)
    frac_lo = (F.col("_hi") - 1) - F.col("_pos")
    interp = (F.when(F.col("_lo") == F.col("_hi"), F.col("_lv"))
               .when(F.col("_lv") == F.col("_hv"), F.col("_lv"))
               .otherwise(frac_lo * F.col("_lv") + frac_hi * F.col("_hv")))
    per_q = per_q.select(*keys, "_qi", interp.alias("_q"))
    out = per_q.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)])
    return out


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Per group, bounded-memory quantiles of the non-null ``value``.

    Each result is one of the group's values whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    keys = list(keys)
    q = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def ratio(num, den):
    """num / den as doubles; null when the denominator is null or zero."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def pivot_mean(df: DataFrame, index: str, columns: str, values: str,
               known: Sequence | None = None) -> DataFrame:
    """Cross-tab of means: one row per ``index``, one column per ``columns`` value.

    Passing the ``known`` column values spares Spark the extra job that
    finds them; without them the distinct values are collected first, which
    is bounded only when the column has few values.
    """
    g = df.groupBy(index)
    g = g.pivot(columns, list(known)) if known is not None else g.pivot(columns)
    return g.agg(F.avg(values))
