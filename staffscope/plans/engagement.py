"""Engagement reports: survey participation, score trends and the
low-responder flight-risk signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import (
    is_departed, is_true, percent, ratio, responder_label, title_label,
)
from staffscope.operators import aggregates as agg
from staffscope.operators.enrich import (
    flag_low_responders, low_responder, newest_extract, survey_response_rate,
    with_response_rate,
)
from staffscope.operators.filters import respondents
from staffscope.operators.joins import (
    align_to_domain, department_membership, status_membership,
)
from staffscope.sources.tables import read_table


def _eng(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "engagement")


def _emp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


SCORES = ", ".join(S.SCORE_COLUMNS)
AVG_SCORES = ", ".join(f"avg({c}) AS {c}" for c in S.SCORE_COLUMNS)


# --- selections and per-employee rates ---------------------------------------

def run_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows that were answered."""
    return respondents(_eng(spark, data_dir))


RESPONDENTS_SQL = "SELECT * FROM engagement WHERE response_flag"


def run_survey_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee id in the survey data, the share of answered rows."""
    return survey_response_rate(_eng(spark, data_dir))


SURVEY_RESPONSE_RATE_SQL = """
SELECT employee_id, avg(response_flag::INTEGER)::DOUBLE AS survey_response_rate
FROM engagement WHERE employee_id IS NOT NULL GROUP BY employee_id
"""


def run_flag_low_responders(spark: SparkSession, data_dir: str,
                            threshold: float = 0.5) -> DataFrame:
    """Per employee: response rate and whether it is below the threshold."""
    return flag_low_responders(_emp(spark, data_dir), _eng(spark, data_dir), threshold)


FLAG_LOW_RESPONDERS_SQL = """
WITH r AS (SELECT employee_id, avg(response_flag::INTEGER)::DOUBLE AS rate
           FROM engagement WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT e.employee_id, r.rate AS survey_response_rate, COALESCE(r.rate < 0.5, false) AS low_responder
FROM (SELECT DISTINCT employee_id FROM employees) e LEFT JOIN r ON e.employee_id = r.employee_id
"""


def run_with_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows plus their survey response rate."""
    return with_response_rate(_emp(spark, data_dir), _eng(spark, data_dir))


WITH_RESPONSE_RATE_SQL = """
WITH r AS (SELECT employee_id, avg(response_flag::INTEGER)::DOUBLE AS rate
           FROM engagement WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT e.*, r.rate AS survey_response_rate
FROM employees e LEFT JOIN r ON e.employee_id = r.employee_id
"""


# --- trends ---------------------------------------------------------------------

def run_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each score per wave, answered surveys only, in wave order."""
    return agg.engagement_trend(_eng(spark, data_dir))


ENGAGEMENT_TREND_SQL = f"""
SELECT wave_number, {AVG_SCORES}
FROM engagement WHERE response_flag AND wave_number IS NOT NULL GROUP BY wave_number
"""


def engagement_trend_long(trend: DataFrame) -> DataFrame:
    """Wave x score means in long form with readable score labels."""
    long = trend.unpivot(["wave_number"], S.SCORE_COLUMNS, "score", "mean_score")
    return (long.where(F.col("mean_score").isNotNull())
            .select("wave_number", "score", title_label("score").alias("score_label"),
                    "mean_score")
            .orderBy("wave_number", "score"))


def run_engagement_trend_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement means per wave and score in long form with readable labels."""
    return engagement_trend_long(agg.engagement_trend(_eng(spark, data_dir)))


# Readable labels of the score columns, as the trend chart shows them.
ENGAGEMENT_TREND_LONG_SQL = f"""
WITH t AS ({ENGAGEMENT_TREND_SQL}),
l AS (SELECT * FROM (VALUES ('manager_effectiveness', 'Manager Effectiveness'),
                           ('psychological_safety', 'Psychological Safety'),
                           ('recognition', 'Recognition'),
                           ('career_development', 'Career Development'),
                           ('senior_leadership_trust', 'Senior Leadership Trust'),
                           ('purpose_meaning', 'Purpose Meaning'),
                           ('wellbeing', 'Wellbeing'),
                           ('confidence_in_role_future', 'Confidence In Role Future'))
      AS v(score, score_label))
SELECT u.wave_number, u.score, l.score_label, u.mean_score
FROM (UNPIVOT t ON {SCORES} INTO NAME score VALUE mean_score) u JOIN l ON u.score = l.score
WHERE u.mean_score IS NOT NULL
"""


def run_engagement_trend_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score means per department and wave over answered surveys."""
    answered = respondents(_eng(spark, data_dir))
    out = agg.engagement_means_by_member(
        answered, department_membership(_emp(spark, data_dir)), "department",
        ["wave_number"])
    return out.select("department", "wave_number",
                      F.col("n_responses").cast("long").alias("n_responses"),
                      *S.SCORE_COLUMNS)


ENGAGEMENT_TREND_BY_DEPARTMENT_SQL = f"""
WITH m AS (SELECT DISTINCT employee_id, department FROM employees
           WHERE employee_id IS NOT NULL AND department IS NOT NULL)
SELECT m.department, g.wave_number, count(*)::BIGINT AS n_responses,
       {", ".join(f"avg(g.{c}) AS {c}" for c in S.SCORE_COLUMNS)}
FROM engagement g JOIN m ON g.employee_id = m.employee_id
WHERE g.response_flag AND g.wave_number IS NOT NULL
GROUP BY 1, 2
"""


def run_engagement_by_exit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score means of employees who left against those who stayed."""
    answered = respondents(_eng(spark, data_dir))
    out = agg.engagement_means_by_member(
        answered, status_membership(_emp(spark, data_dir)), "status", [])
    return out.select("status", F.col("n_responses").cast("long").alias("n_responses"),
                      *S.SCORE_COLUMNS)


ENGAGEMENT_BY_EXIT_STATUS_SQL = f"""
WITH m AS (SELECT DISTINCT employee_id, status FROM employees
           WHERE employee_id IS NOT NULL AND status IS NOT NULL)
SELECT m.status, count(*)::BIGINT AS n_responses,
       {", ".join(f"avg(g.{c}) AS {c}" for c in S.SCORE_COLUMNS)}
FROM engagement g JOIN m ON g.employee_id = m.employee_id
WHERE g.response_flag
GROUP BY 1
"""


# --- participation ---------------------------------------------------------------

def run_survey_participation_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, answered rows and the answered share per wave."""
    eng = _eng(spark, data_dir)
    counts = (eng.where(F.col("wave_number").isNotNull()).groupBy("wave_number")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(is_true("response_flag")).alias("n_answered"),
                   F.count_if(F.col("response_flag").isNull()).alias("n_unknown_flag")))
    return counts.withColumn(
        "participation",
        ratio("n_answered", F.col("n_rows") - F.col("n_unknown_flag")))


SURVEY_PARTICIPATION_BY_WAVE_SQL = """
SELECT wave_number, count(*)::BIGINT AS n_rows, count_if(response_flag)::BIGINT AS n_answered,
       count_if(response_flag IS NULL)::BIGINT AS n_unknown_flag,
       (count_if(response_flag) / NULLIF(count(*) - count_if(response_flag IS NULL), 0))::DOUBLE
         AS participation
FROM engagement WHERE wave_number IS NOT NULL GROUP BY wave_number
"""


def run_score_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each stored score value on answered surveys."""
    answered = respondents(_eng(spark, data_dir)).select(*S.SCORE_COLUMNS)
    long = answered.unpivot([], S.SCORE_COLUMNS, "score", "value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("score", "value").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("in_range", F.col("value").between(1, 5)))


SCORE_VALUE_COUNTS_SQL = """
SELECT score, value, count(*)::BIGINT AS n, (value BETWEEN 1 AND 5) AS in_range
FROM (UNPIVOT (SELECT {scores} FROM engagement WHERE response_flag)
      ON {scores} INTO NAME score VALUE value)
WHERE value IS NOT NULL GROUP BY score, value
""".format(scores=SCORES)


def run_late_rows_by_wave(spark: SparkSession, data_dir: str,
                          max_delay_days: int = 60) -> DataFrame:
    """Per wave, rows recorded more than ``max_delay_days`` after the wave."""
    eng = _eng(spark, data_dir)
    # The UTC calendar day of the instant, whatever the session time zone.
    recorded_day = F.date_from_unix_date(
        F.floor(F.unix_micros("recorded_at") / F.lit(86_400_000_000)).cast("int"))
    delay = F.datediff(recorded_day, F.col("survey_date"))
    return (eng.where(F.col("wave_number").isNotNull()).groupBy("wave_number")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(delay > max_delay_days).alias("n_late"),
                 F.max(delay).cast("int").alias("max_delay_days_seen")))


LATE_ROWS_BY_WAVE_SQL = """
SELECT wave_number, count(*)::BIGINT AS n_rows,
       count_if(date_diff('day', survey_date, (recorded_at AT TIME ZONE 'UTC')::DATE) > 60)::BIGINT
         AS n_late,
       max(date_diff('day', survey_date, (recorded_at AT TIME ZONE 'UTC')::DATE))::INTEGER
         AS max_delay_days_seen
FROM engagement WHERE wave_number IS NOT NULL GROUP BY wave_number
"""


def run_approx_distinct_respondents_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct respondents per wave (HyperLogLog++, 1% rsd); 0 if nobody answered."""
    rows = _eng(spark, data_dir).where(F.col("wave_number").isNotNull())
    answered = F.col("response_flag")
    return (rows.groupBy("wave_number")
            .agg(F.count_if(answered).alias("n_rows"),
                 F.approx_count_distinct(F.when(answered, F.col("employee_id")), rsd=0.01)
                 .cast("double")
                 .alias("n_respondents_est")))


# --- the flight-risk signal ---------------------------------------------------------

def responders(employees: DataFrame, engagement: DataFrame,
               threshold: float = 0.5) -> DataFrame:
    """Employee rows with their low_responder flag (missing rate = regular).

    Catalyst prunes the employee columns a report does not read.
    """
    return (with_response_rate(employees, engagement)
            .withColumn("low_responder", low_responder("survey_response_rate", threshold)))


def attrition_by_responder(flagged: DataFrame) -> DataFrame:
    """Attrition of low against regular survey responders."""
    return (agg.attrition_rate(flagged, "low_responder")
            .select("low_responder", responder_label("low_responder").alias("label"),
                    "n_employees", "n_departed", "attrition_pct"))


def run_attrition_by_responder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition of low survey responders against regular responders."""
    return attrition_by_responder(responders(_emp(spark, data_dir), _eng(spark, data_dir)))


_RESPONDER_CTE = """
WITH r AS (SELECT employee_id, avg(response_flag::INTEGER)::DOUBLE AS rate
           FROM engagement WHERE employee_id IS NOT NULL GROUP BY employee_id),
f AS (SELECT e.*, COALESCE(r.rate < 0.5, false) AS low_responder
      FROM employees e LEFT JOIN r ON e.employee_id = r.employee_id)
"""

ATTRITION_BY_RESPONDER_SQL = _RESPONDER_CTE + """
SELECT low_responder,
       CASE WHEN low_responder THEN 'Low/non-responder (<50%)' ELSE 'Regular responder' END AS label,
       count(*)::BIGINT AS n_employees, count_if(status = 'departed')::BIGINT AS n_departed,
       (100 * count_if(status = 'departed') / count(*))::DOUBLE AS attrition_pct
FROM f GROUP BY low_responder
"""


def responder_risk_ratio(flagged: DataFrame) -> DataFrame:
    """How many times faster low responders leave than regular responders."""
    low = F.col("low_responder")
    rates = flagged.agg(
        agg.segment_rate(flagged, low).alias("low_pct"),
        agg.segment_rate(flagged, ~low).alias("regular_pct"))
    return rates.select(
        "low_pct", "regular_pct",
        F.try_divide(F.col("low_pct"),
                     F.when(F.col("regular_pct") != 0, F.col("regular_pct"))).alias("ratio"))


def run_responder_risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many times faster low survey responders leave than regular ones."""
    return responder_risk_ratio(responders(_emp(spark, data_dir), _eng(spark, data_dir)))


RESPONDER_RISK_RATIO_SQL = _RESPONDER_CTE + """
, g AS (SELECT (100 * count_if(low_responder AND status = 'departed')
                / NULLIF(count_if(low_responder), 0))::DOUBLE AS low_pct,
               (100 * count_if(NOT low_responder AND status = 'departed')
                / NULLIF(count_if(NOT low_responder), 0))::DOUBLE AS regular_pct
        FROM f)
SELECT low_pct, regular_pct, low_pct / NULLIF(regular_pct, 0) AS ratio FROM g
"""


def low_responder_share_by_department(flagged: DataFrame) -> DataFrame:
    """How many times faster low survey responders leave than regular ones."""
    return (flagged.where(F.col("department").isNotNull()).groupBy("department")
            .agg(F.count(F.lit(1)).alias("n_employees"),
                 F.count_if("low_responder").alias("n_low"))
            .withColumn("low_pct", percent("n_low", "n_employees")))


def run_low_responder_share_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of low survey responders in each department."""
    return low_responder_share_by_department(
        responders(_emp(spark, data_dir), _eng(spark, data_dir)))


LOW_RESPONDER_SHARE_BY_DEPARTMENT_SQL = _RESPONDER_CTE + """
SELECT department, count(*)::BIGINT AS n_employees, count_if(low_responder)::BIGINT AS n_low,
       (100 * count_if(low_responder) / count(*))::DOUBLE AS low_pct
FROM f WHERE department IS NOT NULL GROUP BY department
"""



def engagement_before_exit(employees: DataFrame, engagement: DataFrame) -> DataFrame:
    """Leavers' scores in their last answered wave against their earlier waves.

    Leavers are employee ids with a row whose status is exactly 'departed'.
    Per leaver and score: the mean over the last answered wave and over all
    earlier answered waves; then, per score, the mean of those over leavers
    with both, and the mean change (last minus earlier).

    Survey rows are summed per (employee, wave) before anything else, so no
    row-level join happens and a hot id collapses in the partial aggregate;
    a mean over rows is then the sum of sums over the sum of counts.
    """
    leavers = (employees.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
               .agg(F.max(is_departed()).alias("_left")).where("_left")
               .select("employee_id"))
    answered = respondents(engagement).where(F.col("employee_id").isNotNull()
                                             & F.col("wave_number").isNotNull())
    per_wave = (answered.groupBy("employee_id", "wave_number")
                .agg(*agg.score_sums(["employee_id", "wave_number"]))
                .join(leavers, "employee_id", "left_semi"))
    # At most one row per wave for each employee.
    last_wave = F.max("wave_number").over(Window.partitionBy("employee_id"))
    marked = per_wave.withColumn("_is_last", F.col("wave_number") == last_wave)

    def mean(c: str, last: bool):
        chosen = F.col("_is_last") if last else ~F.col("_is_last")
        return F.try_divide(F.sum(F.when(chosen, F.col(f"_sum_{c}"))),
                            F.sum(F.when(chosen, F.col(f"_n_{c}"))))

    per_leaver = marked.groupBy("employee_id").agg(
        *[mean(c, True).alias(f"{c}__last") for c in S.SCORE_COLUMNS],
        *[mean(c, False).alias(f"{c}__earlier") for c in S.SCORE_COLUMNS])
    long = per_leaver.select(
        "employee_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("score"),
                                     F.col(f"{c}__last").alias("last"),
                                     F.col(f"{c}__earlier").alias("earlier"))
                            for c in S.SCORE_COLUMNS])).alias("s")).select("employee_id", "s.*")
    both = long.where(F.col("last").isNotNull() & F.col("earlier").isNotNull())
    return (both.groupBy("score")
            .agg(F.count(F.lit(1)).alias("n_leavers"), F.avg("last").alias("mean_last"),
                 F.avg("earlier").alias("mean_earlier"),
                 F.avg(F.col("last") - F.col("earlier")).alias("mean_change")))


def run_engagement_before_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does engagement drop in a leaver's last answered wave?"""
    return engagement_before_exit(_emp(spark, data_dir), _eng(spark, data_dir))


_LAST_AND_EARLIER = ",\n       ".join(
    f"avg({c}) FILTER (WHERE is_last) AS {c}__last, "
    f"avg({c}) FILTER (WHERE NOT is_last) AS {c}__earlier" for c in S.SCORE_COLUMNS)
_SCORE_PAIRS = ", ".join(f"({c}__last, {c}__earlier) AS {c}" for c in S.SCORE_COLUMNS)

ENGAGEMENT_BEFORE_EXIT_SQL = f"""
WITH l AS (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL
           GROUP BY employee_id HAVING bool_or(COALESCE(status = 'departed', false))),
a AS (SELECT g.* FROM engagement g
      WHERE g.response_flag AND g.wave_number IS NOT NULL
        AND g.employee_id IN (SELECT employee_id FROM l)),
w AS (SELECT a.*, a.wave_number = max(a.wave_number) OVER (PARTITION BY a.employee_id)
               AS is_last
      FROM a),
p AS (UNPIVOT (SELECT employee_id,
       {_LAST_AND_EARLIER}
       FROM w GROUP BY employee_id)
      ON {_SCORE_PAIRS}
      INTO NAME score VALUE last, earlier)
SELECT score, count(*)::BIGINT AS n_leavers, avg(last) AS mean_last,
       avg(earlier) AS mean_earlier, avg(last - earlier) AS mean_change
FROM p WHERE last IS NOT NULL AND earlier IS NOT NULL GROUP BY score
"""


# Bands of an employee's mean manager-effectiveness score, lowest first.
MANAGER_SCORE_BANDS = ["<2", "2-3", "3-4", "4+", "no answer"]


def attrition_by_manager_score_band(employees: DataFrame, engagement: DataFrame) -> DataFrame:
    """Attrition by the band of each employee's mean manager-effectiveness score.

    The mean is over the employee's answered surveys (values as given);
    employees with no such score form the 'no answer' band. Always one row
    per band, in band order.
    """
    per_id = (respondents(engagement).where(F.col("employee_id").isNotNull())
              .groupBy("employee_id")
              .agg(F.avg("manager_effectiveness").alias("_score")))
    score = F.col("_score")
    band = (F.when(score.isNull(), F.lit("no answer")).when(score < 2, F.lit("<2"))
            .when(score < 3, F.lit("2-3")).when(score < 4, F.lit("3-4")).otherwise(F.lit("4+")))
    rated = employees.join(per_id, "employee_id", "left").withColumn("manager_score_band", band)
    rates = agg.attrition_rate(rated, "manager_score_band")
    return (align_to_domain(rates, "manager_score_band", MANAGER_SCORE_BANDS)
            .select("position", "manager_score_band",
                    F.coalesce("n_employees", F.lit(0)).alias("n_employees"),
                    F.coalesce("n_departed", F.lit(0)).alias("n_departed"),
                    "attrition_pct"))


def run_attrition_by_manager_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do people leave managers their surveys rate poorly?"""
    return attrition_by_manager_score_band(_emp(spark, data_dir), _eng(spark, data_dir))


ATTRITION_BY_MANAGER_SCORE_BAND_SQL = """
WITH s AS (SELECT employee_id, avg(manager_effectiveness) AS score FROM engagement
           WHERE response_flag AND employee_id IS NOT NULL GROUP BY employee_id),
f AS (SELECT e.status,
             CASE WHEN s.score IS NULL THEN 'no answer' WHEN s.score < 2 THEN '<2'
                  WHEN s.score < 3 THEN '2-3' WHEN s.score < 4 THEN '3-4' ELSE '4+' END AS band
      FROM employees e LEFT JOIN s ON e.employee_id = s.employee_id),
b AS (SELECT * FROM (VALUES (1, '<2'), (2, '2-3'), (3, '3-4'), (4, '4+'), (5, 'no answer'))
      AS t(position, manager_score_band)),
c AS (SELECT band, count(*) AS n, count_if(status = 'departed') AS d FROM f GROUP BY band)
SELECT b.position::INTEGER AS position, b.manager_score_band,
       COALESCE(c.n, 0)::BIGINT AS n_employees, COALESCE(c.d, 0)::BIGINT AS n_departed,
       (100 * c.d / c.n)::DOUBLE AS attrition_pct
FROM b LEFT JOIN c ON c.band = b.manager_score_band
"""


# --- changes over an employee's time ------------------------------------------

def engagement_change_by_cohort(engagement: DataFrame, employees: DataFrame) -> DataFrame:
    """Mean change of each score from employees' first to latest answered wave, per cohort.

    Employees with one answered wave are left out. Each employee weighs the
    same; a score missing in either wave gives no change.
    """
    answered = engagement.where(is_true("response_flag") & F.col("employee_id").isNotNull())
    # An employee's waves are brought together before the first and latest are picked:
    # picking in each partition beforehand keeps nearly every wave and sends it twice.
    waves = answered.groupBy("employee_id", "wave_number").agg(
        *[F.avg(c).alias(c) for c in S.SCORE_COLUMNS]).repartition("employee_id")
    scores = F.struct(*S.SCORE_COLUMNS)
    per_employee = (waves.groupBy("employee_id")
                    .agg(F.count(F.lit(1)).alias("_waves"),
                         F.min_by(scores, "wave_number").alias("first"),
                         F.max_by(scores, "wave_number").alias("latest"))
                    .where(F.col("_waves") > 1)
                    .select("employee_id", *[(F.col(f"latest.{c}") - F.col(f"first.{c}")).alias(c)
                                             for c in S.SCORE_COLUMNS]))
    cohorts = (employees.where(F.col("legacy_entity_code").isNotNull())
               .select("employee_id", "legacy_entity_code").distinct())
    return (per_employee.join(cohorts, "employee_id").groupBy("legacy_entity_code")
            .agg(F.count(F.lit(1)).alias("n_employees"),
                 *[F.avg(c).alias(c) for c in S.SCORE_COLUMNS]))


def run_engagement_change_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether engagement grew or fell since employees' first survey, per cohort."""
    return engagement_change_by_cohort(read_table(spark, data_dir, "engagement"),
                                       read_table(spark, data_dir, "employees"))


ENGAGEMENT_CHANGE_BY_COHORT_SQL = f"""
WITH a AS (SELECT * FROM engagement WHERE response_flag AND employee_id IS NOT NULL),
b AS (SELECT employee_id, min(wave_number) AS f, max(wave_number) AS l FROM a GROUP BY 1
      HAVING min(wave_number) < max(wave_number)),
d AS (SELECT employee_id, {", ".join(
    f"avg({c}) FILTER (wave_number = l) - avg({c}) FILTER (wave_number = f) AS {c}"
    for c in S.SCORE_COLUMNS)} FROM a JOIN b USING (employee_id) GROUP BY 1),
m AS (SELECT DISTINCT employee_id, legacy_entity_code FROM employees
      WHERE legacy_entity_code IS NOT NULL)
SELECT legacy_entity_code, count(*)::BIGINT AS n_employees,
       {", ".join(f"avg({c}) AS {c}" for c in S.SCORE_COLUMNS)}
FROM d JOIN m USING (employee_id) GROUP BY 1
"""


def exits_after_survey_wave(engagement: DataFrame, employees: DataFrame,
                            horizon_days: int = 180) -> DataFrame:
    """Exits within ``horizon_days`` of a survey, of those who answered and who did not.

    Surveys whose horizon the data does not cover yet are left out, as are
    rows of people who had left by then or whose exit has no date.
    """
    current = newest_extract(employees.select("employee_id", "extracted_at", "status", "exit_date"))
    gone = is_departed()
    people = current.where(~gone | F.col("exit_date").isNotNull()).select(
        "employee_id", F.when(gone, F.col("exit_date")).alias("exit_date"))
    usable = F.col("survey_date").isNotNull() & F.col("response_flag").isNotNull()
    invited = (engagement.select("response_id", "employee_id", "survey_date", "wave_number",
                                 "response_flag")
               .dropDuplicates(["response_id"]).where(usable)
               .groupBy("employee_id", "survey_date", "wave_number",
                        F.col("response_flag").alias("answered"))
               .agg(F.count(F.lit(1)).alias("n"))
               .withColumn("horizon", F.date_add("survey_date", horizon_days)))
    as_of = employees.agg(F.to_date(F.max("extracted_at"))).scalar()
    followed = invited.where(F.col("horizon") <= as_of).join(people, "employee_id").where(
        F.col("exit_date").isNull() | (F.col("exit_date") > F.col("survey_date")))
    left = F.coalesce(F.col("exit_date") <= F.col("horizon"), F.lit(False))
    return (followed.groupBy("wave_number", "answered")
            .agg(F.sum("n").alias("n_rows"),
                 F.sum(F.when(left, F.col("n")).otherwise(0)).alias("n_exits"))
            .withColumn("exit_pct", percent("n_exits", "n_rows")))


def run_exits_after_survey_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether people who skip a survey leave sooner than those who answer it."""
    return exits_after_survey_wave(read_table(spark, data_dir, "engagement"),
                                   read_table(spark, data_dir, "employees"))


EXITS_AFTER_SURVEY_WAVE_SQL = """
WITH c AS (SELECT employee_id, arg_max(COALESCE(status, '') = 'departed', extracted_at) AS gone,
                  arg_max(COALESCE(exit_date, DATE '0001-01-01'), extracted_at) AS exit_date
           FROM employees GROUP BY 1),
r AS (SELECT DISTINCT ON (response_id) * FROM engagement)
SELECT wave_number, response_flag AS answered, count(*)::BIGINT AS n_rows,
       count_if(gone AND exit_date <= survey_date + 180)::BIGINT AS n_exits,
       (100 * count_if(gone AND exit_date <= survey_date + 180) / count(*))::DOUBLE AS exit_pct
FROM r JOIN c USING (employee_id)
WHERE response_flag IS NOT NULL AND (NOT gone OR exit_date > survey_date)
  AND survey_date + 180 <= (SELECT max(extracted_at)::DATE FROM employees)
GROUP BY 1, 2
"""
