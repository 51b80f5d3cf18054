"""People who left one acquisition cohort and came back with a new id in another.

The tables have no key for a person, so an exit and a later hire under the
same name are weighed by what else agrees. How often things agree by chance is
counted over all exits and hires; how often they agree for one person is
fitted to the pairs found, together with the share of pairs that are real.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import is_departed
from staffscope.operators.enrich import newest_extract
from staffscope.plans.cleaning import BLANKS
from staffscope.session import job_folder
from staffscope.sources.sinks import write_table
from staffscope.sources.tables import read_table

#: Last days of the bands from exit to hire; a hire may also come up to OVERLAP days before the exit.
GAPS = (7, 31, 92, 366)
OVERLAP = 31

#: What should agree if two ids are one person.
SIGNS = ["department", "role_level", "pay_band"]

#: Passes of the fit, far more than it takes to settle.
PASSES = 500

MOVES = ["employee_id", "cohort", "exit_date", "new_employee_id", "new_cohort", "hire_date"]


def exits_and_hires(employees: DataFrame) -> DataFrame:
    """One row per name, cohort and day of exits, and of hires.

    People of one name who left (or came) on one day cannot be told apart: the
    smallest id stands for them and ``n`` counts them. So a name that very
    many share has at most two rows per cohort and day. Names are compared
    without accents, capitals and extra blanks.
    """
    name = F.trim(F.regexp_replace("full_name", BLANKS, " "))
    # Pay bands are 15% wide.
    people = newest_extract(employees).where(F.col("legacy_entity_code").isNotNull() & (name != "")).select(
        F.collate(name, "UNICODE_CI_AI").alias("name"), F.col("legacy_entity_code").alias("cohort"), "employee_id",
        "department", "role_level", F.when(F.col("base_salary") > 0, F.floor(F.log("base_salary") / 0.15))
        .alias("pay_band"), "hire_date", F.when(is_departed(), F.col("exit_date")).alias("exit_date"))
    events = people.select("*", F.explode(F.array(
        F.struct(F.lit(True).alias("is_exit"), F.unix_date("exit_date").alias("day")),
        F.struct(F.lit(False).alias("is_exit"), F.unix_date("hire_date").alias("day")))).alias("event"))
    return (events.select("*", "event.*").where("day IS NOT NULL").groupBy("name", "cohort", "is_exit", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min_by(F.struct("employee_id", *SIGNS), "employee_id").alias("who")))


def candidate_moves(events: DataFrame) -> DataFrame:
    """Every hire with the last exit of a namesake from another cohort, and what agrees.

    Running values along each name's timeline find that exit without pairing
    namesakes: it is the last exit, or else the last one of a different cohort.
    """
    # Someone may start the new job shortly before the old one ends.
    at = F.col("day") - F.when(F.col("is_exit"), OVERLAP).otherwise(0)
    line = Window.partitionBy("name").orderBy("at", F.desc("is_exit"), "cohort")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.when(F.col("is_exit"), F.struct("cohort", "day", "n", "who"))
    before = F.last("left", True).over(line.rowsBetween(Window.unboundedPreceding, -1))
    switched = F.when(F.col("is_exit") & (F.col("before")["cohort"] != F.col("cohort")), F.col("before"))
    exits = (events.withColumn("at", at).withColumn("left", left).withColumn("before", before)
             .withColumn("switched", switched).withColumn("other", F.last("switched", True).over(so_far)))
    found = F.when(F.col("before")["cohort"] != F.col("cohort"), F.col("before")).otherwise(F.col("other"))
    namesakes = F.sum(F.when(F.col("is_exit"), F.col("n"))).over(Window.partitionBy("name"))
    gap = F.col("day") - F.col("found")["day"]
    band = sum((gap > last).cast("int") for last in GAPS)
    agree = [(F.col("found")["who"][c] == F.col("who")[c]).cast("int").alias(c) for c in SIGNS]
    return (exits.withColumn("found", found).withColumn("namesakes", namesakes)
            .where(~F.col("is_exit") & F.col("found").isNotNull()
                   & (F.col("found")["who"]["employee_id"] != F.col("who")["employee_id"]))
            .select(F.col("found")["who"]["employee_id"].alias("employee_id"), F.col("found")["cohort"].alias("cohort"),
                    F.date_from_unix_date(F.col("found")["day"]).alias("exit_date"),
                    F.col("who")["employee_id"].alias("new_employee_id"), F.col("cohort").alias("new_cohort"),
                    F.date_from_unix_date("day").alias("hire_date"), band.alias("gap"), *agree,
                    (F.col("namesakes") * F.col("n")).alias("rivals")))


def chance_of_agreement(events: DataFrame) -> dict[str, np.ndarray]:
    """Per sign, how often any exit and any hire differ and agree; for ``gap``, the share of each band."""
    out = {}
    for sign in SIGNS:
        counts = events.where(F.col("who")[sign].isNotNull()).groupBy(F.col("who")[sign].alias("value")).agg(
            F.sum(F.when(F.col("is_exit"), F.col("n")).otherwise(0)).alias("a"),
            F.sum(F.when(F.col("is_exit"), 0).otherwise(F.col("n"))).alias("b"))
        same = counts.agg(F.sum(F.col("a").cast("double") * F.col("b"))
                          / (F.sum("a").cast("double") * F.sum("b"))).first()[0] or 0.0
        out[sign] = np.array([1 - same, same])
    # One row per calendar day.
    days = np.array(events.groupBy("day").agg(
        F.sum(F.when(F.col("is_exit"), F.col("n")).otherwise(0)),
        F.sum(F.when(F.col("is_exit"), 0).otherwise(F.col("n")))).orderBy("day").collect(), float).reshape(-1, 3)
    hired = np.append(0, np.cumsum(days[:, 2]))
    upto = [hired[np.searchsorted(days[:, 0], days[:, 0] + g, "right")] for g in (-OVERLAP - 1, *GAPS, np.inf)]
    bands = np.array([days[:, 1] @ (b - a) for a, b in zip(upto, upto[1:])])
    out["gap"] = bands / max(bands.sum(), 1.0)
    return out


def fit_weights(patterns: list, chance: dict[str, np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
    """The share of real pairs, and how often things agree in them, by expectation maximisation.

    ``patterns`` are (gap, signs..., pairs). One pair of each kind is assumed
    beforehand, so that few pairs cannot make a weight infinite.
    """
    n = np.array([p[-1] for p in patterns], float)
    seen = {c: np.array([-1 if p[i] is None else p[i] for p in patterns], int)
            for i, c in enumerate(["gap", *SIGNS])}
    share, same = 0.1, {c: np.array([0.2, 0.8]) for c in SIGNS} | {"gap": np.array([0.4, 0.3, 0.2, 0.08, 0.02])}
    for _ in range(PASSES):
        odds = np.full(len(n), share / (1 - share))
        for c, value in seen.items():
            odds *= np.where(value < 0, 1.0, same[c][value] / np.maximum(chance[c][value], 1e-9))
        real = n * odds / (1 + odds)
        share = (real.sum() + 1) / (n.sum() + 2)
        for c, value in seen.items():
            total = np.bincount(value[value >= 0], real[value >= 0], len(same[c])) + 1
            same[c] = total / total.sum()
    return share, same


def same_person_in_two_cohorts(employees: DataFrame, folder: str, least: float = 0.9) -> DataFrame:
    """Exits that were moves: the old id, the new one, and how likely they are one person.

    Pairs below a probability of ``least`` are left out. What is missing on
    either side counts neither way. Among several namesakes, each is as
    likely as the others to be the person. An old id leads to one new id at
    most, the likeliest, then the first hired, and a new one comes from one old id.
    Ids without a name or cohort take no part. Work tables go below ``folder``.
    """
    spark = employees.sparkSession
    events = spark.read.parquet(write_table(exits_and_hires(employees), os.path.join(folder, "events")))
    pairs = spark.read.parquet(write_table(candidate_moves(events), os.path.join(folder, "pairs")))
    patterns = pairs.groupBy("gap", *SIGNS).count().collect()
    chance = chance_of_agreement(events)
    share, same = fit_weights(patterns, chance)
    odds = F.lit(share / (1 - share)) / F.col("rivals")
    for c in ("gap", *SIGNS):
        weights = F.array(*[F.lit(float(m / max(u, 1e-9))) for m, u in zip(same[c], chance[c])])
        odds *= F.coalesce(F.get(weights, F.col(c)), F.lit(1.0))
    likely = pairs.select(*MOVES, (odds / (1 + odds)).alias("probability")).where(F.col("probability") >= least)
    best = F.max_by(F.struct(*MOVES[1:], "probability"),
                    F.struct("probability", -F.unix_date("hire_date"), -F.col("new_employee_id")))
    return likely.groupBy("employee_id").agg(best.alias("move")).select("employee_id", "move.*")


def run_same_person_in_two_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits that were moves to another acquisition cohort under a new id."""
    return same_person_in_two_cohorts(read_table(spark, data_dir, S.EMPLOYEES), job_folder(spark, "cohort_moves"))
