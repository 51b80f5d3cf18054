"""Distributions: equal-width histograms and exact or approximate quantiles.

Exact quantiles need each value's rank within its group. The rows are first
reduced to (group, value, count). Each group is cut into slices of similar
size, running counts are taken within a slice, and a small table of slice
totals supplies the count before each slice. No task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.operators.aggregates import not_null


def histogram(values: DataFrame, column: str, bins: int = 30,
              divisor: float = 1.0, widen: float = 0.5) -> DataFrame:
    """Equal-width bins from the minimum to the maximum, empty bins kept.

    Value x goes to bin ``min(floor((x - lo) * bins / (hi - lo)), bins - 1)``
    computed on the stored (unscaled) value, so values on an inner edge go
    up and the maximum falls in the last bin. Edges are divided by
    ``divisor`` (12 turns months into years). A constant column is widened
    by ``widen * divisor`` on each side. No rows when there are no values.
    """
    vals = values.where(F.col(column).isNotNull()).select(F.col(column).alias("x"))
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    pad = widen * divisor
    lo_raw = bounds.select("lo").scalar()
    hi_raw = bounds.select("hi").scalar()
    lo = F.when(lo_raw == hi_raw, lo_raw - F.lit(pad)).otherwise(lo_raw)
    hi = F.when(lo_raw == hi_raw, hi_raw + F.lit(pad)).otherwise(hi_raw)
    span = hi - lo
    bin_of = F.least(F.floor((F.col("x") - lo) * F.lit(bins) / span),
                     F.lit(bins - 1)).cast("int")
    counts = vals.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = values.sparkSession
    # At most ``bins`` rows on each side.
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    edges = grid.select(
        "bin",
        ((lo + F.col("bin") * span / F.lit(bins)) / F.lit(divisor)).alias("lower_years"),
        ((lo + (F.col("bin") + 1) * span / F.lit(bins)) / F.lit(divisor)).alias("upper_years"),
    ).where(lo_raw.isNotNull())
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower_years", "upper_years",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def value_counts_cumulative(df: DataFrame, keys: list[str], value: str,
                            slices: int = 100, one_in: int = 1000) -> DataFrame:
    """(keys, value, c, cum, n): count, running count and group size per value.

    ``cum`` counts the group's values up to and including ``value``. Values
    are cut into up to ``slices`` slices per group, at percentiles of one in
    ``one_in`` distinct values. The sample follows from a hash of the values,
    so it is the same whenever the plan is evaluated; it only spreads the
    work, and groups without a sampled value are one slice.
    """
    counts = (df.where(not_null(*keys, value))
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c")))
    cuts = (counts.where(F.pmod(F.xxhash64(value), F.lit(one_in)) == 0)
            .groupBy(*keys).agg(F.percentile(value, [i / slices for i in range(1, slices)] or [0.5])
                                .alias("_cuts")))
    below = F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))
    sliced = (counts.join(cuts, keys, "left")
              .withColumn("_slice", F.when(F.col("_cuts").isNull(), 0).otherwise(below))
              .drop("_cuts"))
    earlier = (Window.partitionBy(*keys).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sliced.groupBy(*keys, "_slice").agg(F.sum("c").alias("_size"))
               .select(*keys, "_slice",
                       F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
                       F.sum("_size").over(Window.partitionBy(*keys)).alias("n")))
    within = (Window.partitionBy(*keys, "_slice").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sliced.withColumn("_within", F.sum("c").over(within))
            .join(offsets, [*keys, "_slice"])
            .select(*keys, value, "c", (F.col("_before") + F.col("_within")).alias("cum"), "n"))


def quantile_rank(n: Column, p: float, method: str) -> Column:
    """1-based (fractional) rank of the p-quantile among n sorted values.

    ``linear``: (n - 1) * p + 1. ``hazen``: n * p + 0.5, clamped to 1..n.
    """
    if method == "linear":
        return (n - 1) * F.lit(p) + 1
    if method == "hazen":
        return F.least(F.greatest(n * F.lit(p) + F.lit(0.5), F.lit(1.0)), n.cast("double"))
    raise ValueError(f"unknown quantile method {method!r}")


def _value_at(rank: Column, value: str) -> Column:
    """Aggregate: the value whose run of equal values covers integer ``rank``."""
    return F.max(F.when((F.col("cum") - F.col("c") < rank) & (rank <= F.col("cum")),
                        F.col(value)))


def exact_quantiles(cumulative: DataFrame, keys: list[str], value: str,
                    probs: dict[str, float], method: str = "linear") -> DataFrame:
    """Per group: n and one interpolated quantile column per entry of ``probs``."""
    n = F.col("n")
    cols = []
    ranked = cumulative
    for name, p in probs.items():
        h = quantile_rank(n, p, method)
        ranked = (ranked.withColumn(f"_{name}_lo", F.floor(h))
                  .withColumn(f"_{name}_hi", F.least(F.floor(h) + 1, n))
                  .withColumn(f"_{name}_f", h - F.floor(h)))
    for name in probs:
        cols += [_value_at(F.col(f"_{name}_lo"), value).alias(f"_{name}_vlo"),
                 _value_at(F.col(f"_{name}_hi"), value).alias(f"_{name}_vhi"),
                 F.first(f"_{name}_f").alias(f"_{name}_f")]
    agg = ranked.groupBy(*keys).agg(F.first("n").alias("n"), *cols)
    out = [*keys, "n"]
    for name in probs:
        vlo, vhi, f = F.col(f"_{name}_vlo"), F.col(f"_{name}_vhi"), F.col(f"_{name}_f")
        out.append((vlo + f * (vhi - vlo)).alias(name))
    return agg.select(*out)


def box_summary(df: DataFrame, key: str, value: str, method: str = "linear") -> DataFrame:
    """Box-plot statistics per non-null key.

    Columns: n, q1, median, q3, whisker_low, whisker_high, n_outliers, mean.
    Whiskers reach the furthest value within 1.5 IQR of the box and never
    end inside it; outliers are counted, not listed.
    """
    cumulative = value_counts_cumulative(df, [key], value)
    quart = exact_quantiles(cumulative, [key], value,
                            {"q1": 0.25, "median": 0.5, "q3": 0.75}, method)
    fences = quart.select(
        key, "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi_fence"))
    x = F.col(value)
    # One row per group: adaptive execution broadcasts it after checking its
    # size at run time, or splits skewed partitions of a shuffle join.
    joined = cumulative.join(fences, key, "inner")
    stats = joined.groupBy(key).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"),
        F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(x >= F.col("_lo_fence"), x)).alias("_wl"),
        F.max(F.when(x <= F.col("_hi_fence"), x)).alias("_wh"),
        F.sum(F.when((x < F.col("_lo_fence")) | (x > F.col("_hi_fence")),
                     F.col("c")).otherwise(F.lit(0))).alias("n_outliers"),
    )
    means = (df.where(not_null(key, value)).groupBy(key)
             .agg(F.avg(value).alias("mean")))
    return (stats.join(means, key, "inner")
            .select(key, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                    F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
                    F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
                    F.col("n_outliers").cast("long").alias("n_outliers"), "mean"))


def approx_quantiles(df: DataFrame, keys: list[str], value: str,
                     probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Per group: n_values (exact) and approximate quantiles.

    ``percentile_approx`` keeps a bounded sketch per group and task; the
    rank error is at most n / accuracy.
    """
    pcts = F.percentile_approx(value, list(probs.values()), accuracy)
    agg = (df.where(not_null(*keys, value)).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n_values"), pcts.alias("_q")))
    return agg.select(*keys, "n_values",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
