"""Grouped and ungrouped aggregates: rates, counts, means and frequency tables.

Every aggregate here is a plain Spark aggregation, so it runs as a partial
(map-side) aggregate, a shuffle of one row per group and task, and a final
aggregate. Group keys are filtered for NULL first, as the reports leave
unknown groups out while those rows still count in firm-wide baselines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import (
    as_label, attrition_counts, attrition_pct, bool_label, col_or_name,
    flag_share_pct, is_active, is_departed, is_true, percent, tenure_years,
)


def not_null(*cols: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def rank_positions(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number the rows of an aggregate result 1..n in the given order.

    Meant for report-sized results (one row per department, level, ...):
    the ranking window has no partition key.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def order_by_metric(df: DataFrame, metric: str, key: str,
                    ascending: bool = False) -> DataFrame:
    """Groups ordered by a rate or count (missing last), then by key for ties."""
    m = F.col(metric)
    return df.orderBy(m.asc_nulls_last() if ascending else m.desc_nulls_last(), F.col(key))


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    """Groups ordered by their key (role level, wave)."""
    return df.orderBy(F.col(key).asc_nulls_last())


def attrition_rate(employees: DataFrame, *keys: str) -> DataFrame:
    """Attrition per non-null group: n_employees, n_departed, attrition_pct.

    Every row counts in the denominator, NULL status included; only status
    exactly 'departed' counts as a leaver.
    """
    return (employees.where(not_null(*keys))
            .groupBy(*keys)
            .agg(*attrition_counts())
            .withColumn("attrition_pct", attrition_pct()))


def overall_attrition(employees: DataFrame) -> DataFrame:
    """One row: n_employees, n_departed and attrition_pct (0.0 with no rows)."""
    return (employees.agg(*attrition_counts())
            .withColumn("attrition_pct",
                        F.coalesce(attrition_pct(), F.lit(0.0))))


def overall_attrition_rate(employees: DataFrame) -> DataFrame:
    """One row: attrition_pct over all employee rows."""
    return overall_attrition(employees).select("attrition_pct")


def with_baseline(grouped: DataFrame, employees: DataFrame,
                  name: str = "overall_pct") -> DataFrame:
    """Attach the firm-wide attrition rate to every group row.

    The baseline is a one-row aggregate evaluated once as a scalar subquery.
    """
    return grouped.withColumn(name, overall_attrition_rate(employees).scalar())


def attrition_with_baseline(employees: DataFrame, key: str,
                            name: str = "overall_pct") -> DataFrame:
    """Attrition per non-null ``key`` beside the rate over all rows, in one scan.

    Rows are grouped with the NULL key kept, the baseline is summed over the
    group rows (one per key value, so the window is small), and only then is
    the NULL group dropped: unknown groups count in the baseline, not as a row.
    """
    grouped = employees.groupBy(key).agg(*attrition_counts())
    everyone = Window.partitionBy()
    baseline = F.coalesce(
        percent(F.sum("n_departed").over(everyone), F.sum("n_employees").over(everyone)),
        F.lit(0.0))
    return (grouped.withColumn(name, baseline)
            .where(F.col(key).isNotNull())
            .select(key, "n_employees", "n_departed",
                    attrition_pct().alias("attrition_pct"), name))


def segment_rate(employees: DataFrame, cond: Column) -> Column:
    """Aggregate expression: attrition_pct of the rows meeting ``cond``.

    NULL when no row meets it.
    """
    inside = F.coalesce(cond, F.lit(False))
    return percent(F.count_if(inside & is_departed()), F.count_if(inside))


def status_counts(employees: DataFrame) -> DataFrame:
    """One row: rows with status exactly 'active' and exactly 'departed'."""
    return employees.agg(F.count_if(is_active()).alias("n_active"),
                         F.count_if(is_departed()).alias("n_departed"))


def column_means(employees: DataFrame) -> DataFrame:
    """One row: mean tenure in years and mean compa-ratio, NULLs skipped."""
    return employees.agg(F.avg(tenure_years()).alias("avg_tenure_years"),
                         F.avg("compa_ratio").alias("avg_compa_ratio"))


def regrettable_share(attrition_log: DataFrame) -> DataFrame:
    """One row: percentage of regrettable exits among flagged log rows.

    0.0 for an empty log, NULL when rows exist but no flag is set.
    """
    return attrition_log.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(0.0))
        .otherwise(flag_share_pct("regrettable_flag")).alias("regrettable_pct"))


def kpi_aggregates() -> list[Column]:
    return [
        F.count_if(is_active()).alias("active_headcount"),
        F.count(F.lit(1)).alias("n_employees"),
        F.coalesce(percent(F.count_if(is_departed()), F.count(F.lit(1))),
                   F.lit(0.0)).alias("attrition_pct"),
        F.avg(tenure_years()).alias("avg_tenure_years"),
        F.avg("compa_ratio").alias("avg_compa_ratio"),
    ]


def kpi_summary(employees: DataFrame, attrition_log: DataFrame) -> DataFrame:
    """The five headline figures as one row."""
    return (employees.agg(*kpi_aggregates())
            .withColumn("regrettable_pct", regrettable_share(attrition_log).scalar())
            .select("active_headcount", "attrition_pct", "avg_tenure_years",
                    "regrettable_pct", "avg_compa_ratio"))


def score_means(scores: list[str] | None = None) -> list[Column]:
    return [F.avg(c).alias(c) for c in (scores or S.SCORE_COLUMNS)]


def engagement_trend(engagement: DataFrame) -> DataFrame:
    """Mean of each score per wave over answered surveys, in wave order."""
    means = (engagement.where(is_true("response_flag") & F.col("wave_number").isNotNull())
             .groupBy("wave_number").agg(*score_means()))
    return order_by_key(means, "wave_number")


def score_sums(keys: list[str]) -> list[Column]:
    """Sum and count of each score, to combine into means after a join."""
    out = [F.count(F.lit(1)).alias("_rows")]
    for c in S.SCORE_COLUMNS:
        out += [F.sum(c).alias(f"_sum_{c}"), F.count(c).alias(f"_n_{c}")]
    return out


def means_from_sums(keys: list[str]) -> list[Column]:
    out = [F.sum("_rows").alias("n_responses")]
    for c in S.SCORE_COLUMNS:
        out.append(F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}")).alias(c))
    return out


def engagement_means_by_member(answered: DataFrame, membership: DataFrame,
                               member: str, extra_keys: list[str]) -> DataFrame:
    """Score means of answered surveys per ``member`` group (and extra keys).

    ``membership`` maps employee_id to ``member`` (distinct pairs). Survey
    rows are first summed per (employee_id, extra keys), so the join sees
    one row per employee and key instead of every survey row.
    """
    keys = ["employee_id", *extra_keys]
    partial = (answered.where(not_null(*keys))
               .groupBy(*keys).agg(*score_sums(keys)))
    joined = partial.join(membership, "employee_id", "inner")
    return (joined.groupBy(member, *extra_keys)
            .agg(*means_from_sums([member, *extra_keys])))


def value_counts(df: DataFrame, column: str, keep_nulls: bool = False) -> DataFrame:
    """Frequency of each value of ``column`` (exact match), as ``column, n``."""
    src = df if keep_nulls else df.where(F.col(column).isNotNull())
    return src.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` with their sorted position."""
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    # Spark's default string order compares UTF-8 bytes, which is code point order.
    return rank_positions(values, F.col(column))


EXIT_FIELDS = ["exit_type", "pathway", "regrettable_flag"]


def exit_labels() -> dict[str, Column]:
    """Display text of the exit fields: as stored, booleans 'True'/'False', NULL 'nan'."""
    return {"exit_type": as_label("exit_type"), "pathway": as_label("pathway"),
            "regrettable_flag": bool_label("regrettable_flag")}


def exit_characteristics(attrition_log: DataFrame, keep_nulls: bool = True) -> DataFrame:
    """Counts of exit type, pathway and regrettable flag as (field, value, n).

    Values are text as stored; booleans read 'True'/'False' and a missing
    value is its own 'nan' category unless ``keep_nulls`` is false.
    """
    labelled = attrition_log.select(*[c.alias(n) for n, c in exit_labels().items()])
    long = labelled.unpivot([], EXIT_FIELDS, "field", "value")
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    if not keep_nulls:
        counts = counts.where(F.col("value") != F.lit("nan"))
    return counts


def group_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per non-null key: count of non-null values and their mean."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(value).alias("n_values"),
                 F.avg(value).alias(f"avg_{value}")))


def metric_for(key: str, value, metric) -> Column:
    """Aggregate expression: the metric of the group whose key equals value."""
    return F.max(F.when(F.col(key) == F.lit(value), col_or_name(metric)))
