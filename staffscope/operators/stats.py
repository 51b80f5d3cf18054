"""Statistics over attrition counts: intervals, tests, survival, bootstrap.

The counting is done by Spark aggregates. Special functions (the normal
tail, log-gamma) are static methods of commons-math, which ships with Spark,
called in the JVM; only the bootstrap's random draws run in pandas, spread
over tasks by replicate.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffscope.functions.columns import is_departed, percent

Z_95 = 1.959963984540054


def wilson_bounds(d: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Lower and upper Wilson score bounds of d / n, in percent."""
    n = n.cast("double")
    p = d / n
    z2 = z * z
    centre = p + F.lit(z2) / (2 * n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n))
    denom = 1 + F.lit(z2) / n
    return (100 * (centre - half) / denom, 100 * (centre + half) / denom)


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    """A static double-valued Java method, called in the JVM for each row."""
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """2 * (1 - Phi(|z|)) = erfc(|z| / sqrt(2)), from commons-math on Spark's classpath."""
    return _reflect_double("org.apache.commons.math3.special.Erf", "erfc",
                           F.abs(z).cast("double") / F.lit(math.sqrt(2.0)))


def log_gamma(x: Column) -> Column:
    return _reflect_double("org.apache.commons.math3.special.Gamma", "logGamma",
                           x.cast("double"))


def log_choose(n: Column, k: Column) -> Column:
    """log of the binomial coefficient n over k."""
    return log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)


def two_proportion_z_test(n1: Column, d1: Column, n0: Column, d0: Column) -> list[Column]:
    """diff_pct, z and p_value of a pooled two-proportion z test.

    z and p_value are NULL when a group is empty or the pooled share is 0 or 1.
    """
    p1 = F.try_divide(d1, n1)
    p0 = F.try_divide(d0, n0)
    p = F.try_divide(d1 + d0, n1 + n0)
    se = F.sqrt(p * (1 - p) * (F.lit(1.0) / n1 + F.lit(1.0) / n0))
    valid = (n1 > 0) & (n0 > 0) & (p > 0) & (p < 1)
    z = F.when(valid, (p1 - p0) / se)
    return [(100 * (p1 - p0)).alias("diff_pct"), z.alias("z"),
            F.when(z.isNotNull(), normal_two_sided_p(z)).alias("p_value")]


def fisher_exact(cells: DataFrame, slack: float = 1e-7, chunk: int = 1 << 16) -> DataFrame:
    """Two-sided Fisher exact p-value of each 2x2 table [[a, b], [c, d]] in ``cells``.

    Sums the hypergeometric probabilities (margins fixed) of every table no
    more likely than the observed one, relative slack ``slack``. The possible
    tables are spread over tasks in chunks. ``p_value`` is 1.0 when a margin
    is 0.
    """
    table = ["a", "b", "c", "d"]
    a, b, c, d = (F.col(x).cast("long") for x in table)
    r1, r2, c1 = a + b, c + d, a + c
    n = r1 + r2
    least = F.greatest(F.lit(0).cast("long"), c1 - r2)
    most = F.least(r1, c1)
    tasks = cells.sparkSession.sparkContext.defaultParallelism
    support = (cells.select(*table).distinct()
               .select(*table, F.explode(F.sequence(least, most, F.lit(chunk).cast("long")))
                       .alias("_from"))
               .repartition(tasks, *table, "_from")
               .select(*table, F.explode(F.sequence(
                   F.col("_from"), F.least(F.col("_from") + (chunk - 1), most))).alias("_x")))
    norm = log_choose(n, c1)
    log_p = log_choose(r1, F.col("_x")) + log_choose(r2, c1 - F.col("_x")) - norm
    log_p_obs = log_choose(r1, a) + log_choose(r2, c1 - a) - norm
    kept = F.when(log_p <= log_p_obs + F.lit(math.log1p(slack)), F.exp(log_p))
    # The Java calls are evaluated in a projection; the sum reads their result.
    sums = (support.select(*table, kept.alias("_term"))
            .groupBy(*table).agg(F.sum("_term").alias("_p")))
    margin_zero = (r1 == 0) | (r2 == 0) | (c1 == 0) | (c1 == n)
    p_value = F.when(margin_zero, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.coalesce(F.col("_p"), F.lit(0.0))))
    return cells.join(sums, table, "left").select(*cells.columns, p_value.alias("p_value"))


def kaplan_meier(df: DataFrame, group: str, time: str = "tenure_months") -> DataFrame:
    """Kaplan-Meier retention per group over ``time``; departed rows are events.

    Rows are first counted per (group, time); the running sums are windows
    over those counts, one distinct time per row. The running product of
    (1 - events / at risk) is the exponential of a running sum of
    ``log1p(-events / at risk)``; once every row at risk has left, the
    survival is 0 from then on.
    """
    per_t = (df.where(F.col(group).isNotNull() & F.col(time).isNotNull())
             .groupBy(group, time)
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.count_if(is_departed()).alias("n_events")))
    from_top = (Window.partitionBy(group).orderBy(F.col(time).desc())
                .rowsBetween(Window.unboundedPreceding, 0))
    with_risk = per_t.withColumn("n_at_risk", F.sum("_rows").over(from_top))
    events = with_risk.where(F.col("n_events") > 0).withColumn(
        "_all_left", F.col("n_events") == F.col("n_at_risk"))
    upto = (Window.partitionBy(group).orderBy(time)
            .rowsBetween(Window.unboundedPreceding, 0))
    log_factor = F.when(F.col("_all_left"), F.lit(0.0)).otherwise(
        F.log1p(-F.col("n_events") / F.col("n_at_risk")))
    ended = F.max(F.col("_all_left").cast("int")).over(upto) == 1
    survival = F.when(ended, F.lit(0.0)).otherwise(F.exp(F.sum(log_factor).over(upto)))
    return events.select(group, time, F.col("n_at_risk").cast("long").alias("n_at_risk"),
                         F.col("n_events").cast("long").alias("n_events"),
                         survival.alias("survival"))


def bootstrap_ratio_replicates(spark, counts: DataFrame, replicates: int,
                               seed: int) -> DataFrame:
    """Replicates of (low_pct / regular_pct) under the row bootstrap.

    Resampling N employee rows with replacement only moves rows between the
    four cells (low or regular, departed or not), so each replicate is one
    multinomial draw of N over the observed cell shares: exactly the row
    bootstrap, without materialising N rows per replicate. ``counts`` is the
    one-row frame with n_low, d_low, n_regular, d_regular. The ratio is
    infinite where only low responders left; replicates in which a group is
    empty or nobody left have none and are not returned.
    """
    cells = ["d_low", "s_low", "d_regular", "s_regular"]
    base = counts.select(
        F.col("d_low"), (F.col("n_low") - F.col("d_low")).alias("s_low"),
        F.col("d_regular"), (F.col("n_regular") - F.col("d_regular")).alias("s_regular"))
    n_parts = max(1, min(64, replicates // 50))
    reps = spark.range(0, replicates, numPartitions=n_parts).select(
        F.col("id").alias("replicate"),
        *[base.select(c).scalar().alias(c) for c in cells])

    def draw(batches):
        for pdf in batches:
            out = np.full(len(pdf), np.nan)
            for i, row in enumerate(pdf.itertuples(index=False)):
                obs = np.array([row.d_low, row.s_low, row.d_regular, row.s_regular], float)
                total = obs.sum()
                if total <= 0:
                    continue
                rng = np.random.default_rng([seed, int(row.replicate)])
                dl, sl, dr, sr = rng.multinomial(int(total), obs / total)
                if dl + sl == 0 or dr + sr == 0 or dl + dr == 0:
                    continue
                out[i] = (dl / (dl + sl)) / (dr / (dr + sr)) if dr else np.inf
            yield pd.DataFrame({"replicate": pdf["replicate"], "ratio": out})

    return reps.mapInPandas(draw, "replicate long, ratio double").dropna(
        subset=["ratio"])


def responder_cell_counts(enriched: DataFrame) -> DataFrame:
    """One row: rows and departed rows of low and of regular responders."""
    low = F.col("low_responder")
    return enriched.agg(
        F.count_if(low).alias("n_low"),
        F.count_if(low & is_departed()).alias("d_low"),
        F.count_if(~low).alias("n_regular"),
        F.count_if(~low & is_departed()).alias("d_regular"))


def bootstrap_ratio_interval(enriched: DataFrame, replicates: int = 2000,
                             confidence: float = 0.95, seed: int = 7) -> DataFrame:
    """Percentile bootstrap interval of the low/regular responder attrition ratio."""
    spark = enriched.sparkSession
    counts = responder_cell_counts(enriched)
    reps = bootstrap_ratio_replicates(spark, counts, replicates, seed)
    alpha = (1 - confidence) / 2
    interval = reps.agg(
        F.count(F.lit(1)).alias("n_replicates"),
        F.percentile("ratio", F.lit(alpha)).alias("ratio_lower"),
        F.percentile("ratio", F.lit(1 - alpha)).alias("ratio_upper"))
    low_pct = percent("d_low", "n_low")
    reg_pct = percent("d_regular", "n_regular")
    return counts.select(
        "n_low", "d_low", "n_regular", "d_regular",
        low_pct.alias("low_pct"), reg_pct.alias("regular_pct"),
        F.try_divide(low_pct, F.when(reg_pct != 0, reg_pct)).alias("ratio"),
        interval.select("ratio_lower").scalar().alias("ratio_lower"),
        interval.select("ratio_upper").scalar().alias("ratio_upper"),
        interval.select("n_replicates").scalar().alias("n_replicates"),
        F.lit(confidence).alias("confidence"))
