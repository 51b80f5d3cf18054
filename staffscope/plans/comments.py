"""What leavers say in survey comments that others do not."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffscope import schema as S
from staffscope.functions.columns import is_departed
from staffscope.operators.distributions import value_counts_cumulative
from staffscope.operators.enrich import newest_extract
from staffscope.operators.joins import skew_safe_join
from staffscope.operators.stats import two_proportion_z_test
from staffscope.session import job_folder
from staffscope.sources.sinks import write_table
from staffscope.sources.tables import read_table


@F.pandas_udf(T.StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Lower case, with accents composed (Unicode form NFC)."""
    return texts.str.lower().str.normalize("NFC")


def phrases(text: Column, longest: int = 3) -> Column:
    """Distinct phrases of 1 to ``longest`` successive words, joined by single spaces."""
    found = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))

    def joined(words: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(words, lambda _, i: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(longest), F.size(words) - i)),
            lambda n: F.array_join(F.slice(words, i + 1, n), " ")))))

    # As an argument, the words are looked for once instead of once per phrase.
    return F.transform(F.array(found), joined)[0]


def phrase_counts(engagement: DataFrame, employees: DataFrame, min_leavers: int = 5) -> DataFrame:
    """How many leavers and other employees used each phrase, and how many commented.

    A person counts once for a phrase, however often they wrote it.
    """
    staff = newest_extract(employees.select("employee_id", "status", "extracted_at")).select(
        "employee_id", is_departed().alias("gone"))
    comments = engagement.where("comment IS NOT NULL AND employee_id IS NOT NULL").select("employee_id", "comment")
    comments = skew_safe_join(comments, staff, "employee_id", "inner")
    people = comments.select("employee_id", "gone").distinct().agg(
        F.struct(F.count_if("gone").alias("leavers"), F.count_if(~F.col("gone")).alias("others"))).scalar()
    return (comments.select("employee_id", "gone", plain_text("comment").alias("text"))
            .select("employee_id", "gone", F.explode(phrases(F.col("text"))).alias("phrase")).distinct()
            .groupBy("phrase").agg(F.count_if("gone").alias("n_leavers"), F.count_if(~F.col("gone")).alias("n_others"))
            .where(F.col("n_leavers") >= min_leavers)
            .select("*", people["leavers"].alias("all_leavers"), people["others"].alias("all_others")))


def typical_phrases(counts: DataFrame, level: float = 0.05) -> DataFrame:
    """Compare the shares of leavers and others; mark phrases typical of leavers.

    ``typical`` holds the share of false finds among all phrases to ``level``
    (Benjamini-Hochberg). The ranks of the p-values come from counts per
    distinct value, so no task sorts all phrases.
    """
    leavers, others = F.col("all_leavers"), F.col("all_others")
    tested = counts.select(
        "phrase", "n_leavers", "n_others",
        *[(100 * F.try_divide(n, total)).alias(name) for n, total, name in (
            (F.col("n_leavers"), leavers, "leavers_pct"), (F.col("n_others"), others, "others_pct"))],
        *two_proportion_z_test(leavers, F.col("n_leavers"), others, F.col("n_others"))[1:])
    ranked = value_counts_cumulative(tested.withColumn("test", F.lit(1)), ["test"], "p_value")
    limit = ranked.where(F.col("p_value") <= level * F.col("cum") / F.col("n")).agg(F.max("p_value")).scalar()
    typical = F.coalesce((F.col("z") > 0) & (F.col("p_value") <= limit), F.lit(False))
    return tested.select("phrase", "n_leavers", "n_others", "leavers_pct", "others_pct", "z", typical.alias("typical"))


def run_phrases_typical_of_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and phrases that leavers used in comments more often than others."""
    counts = phrase_counts(read_table(spark, data_dir, S.ENGAGEMENT), read_table(spark, data_dir, S.EMPLOYEES))
    return typical_phrases(spark.read.parquet(write_table(counts, job_folder(spark, "phrase_counts"))))


# All columns but ``typical``.
PHRASE_SHARES_SQL = r"""
WITH s AS (SELECT employee_id, COALESCE(status = 'departed', false) AS gone FROM employees
           QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) = 1),
c AS (SELECT employee_id, gone, regexp_extract_all(nfc_normalize(lower(comment)), '[\p{L}\p{M}\p{Nd}]+') AS w
      FROM engagement JOIN s USING (employee_id) WHERE comment IS NOT NULL),
t AS (SELECT count(DISTINCT employee_id) FILTER (WHERE gone) AS l,
             count(DISTINCT employee_id) FILTER (WHERE NOT gone) AS o FROM c),
p AS (SELECT DISTINCT employee_id, gone, array_to_string(w[i:i + k - 1], ' ') AS phrase
      FROM (SELECT *, unnest(range(1, len(w) + 1)) AS i FROM c), range(1, 4) r(k) WHERE i + k - 1 <= len(w)),
n AS (SELECT phrase, count(*) FILTER (WHERE gone) AS a, count(*) FILTER (WHERE NOT gone) AS b
      FROM p GROUP BY phrase HAVING count(*) FILTER (WHERE gone) >= 5),
z AS (SELECT n.*, l, o, CASE WHEN o > 0 AND a + b < l + o THEN
        (a / l - b / o) / sqrt((a + b) / (l + o) * (1 - (a + b) / (l + o)) * (1 / l + 1 / o)) END AS z FROM n, t)
SELECT phrase, a AS n_leavers, b AS n_others, 100 * a / l AS leavers_pct, 100 * b / NULLIF(o, 0) AS others_pct, z
FROM z
"""
