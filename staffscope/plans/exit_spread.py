"""Whether one exit in a team draws others after it.

Pairs of leavers who shared a team are counted by how close together they
left, then again after their exit dates were dealt out anew within each
department. A keyed shuffle gives every leaver's new date from their place in
the department alone, so tasks agree on a deal without exchanging rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope import schema as S
from staffscope.functions.columns import is_departed
from staffscope.operators.enrich import newest_extract
from staffscope.session import job_folder
from staffscope.sources.sinks import write_table
from staffscope.sources.tables import read_stored, read_table
from staffscope.streaming.team_exits import teams_with_managers

WINDOWS = (30, 90, 180)

#: Deals in a block, and blocks; 10,000 deals give a p-value a standard error of at most 0.005.
DEALS, BLOCKS = 100, 100

#: Steps of the shuffle; each halves what a new place still tells about the old one.
STEPS = 40

#: Leavers of a team that one task handles; larger teams are counted by day.
TEAM = 4096


class Calendar:
    """Leavers per department and exit day, which is all that a deal has to know."""

    def __init__(self, rows: list) -> None:
        """``rows`` are (department, day, leavers), in the order of their places."""
        units = list(dict.fromkeys(r[0] for r in rows))
        self.unit = np.array([units.index(r[0]) for r in rows], np.int64)
        self.days = np.array([r[1] for r in rows], np.int64)
        self.counts = np.array([r[2] for r in rows], np.int64)
        self.ends = np.cumsum(self.counts)
        self.sizes = np.bincount(self.unit, self.counts).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def unit_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1

    def deal(self, places: np.ndarray, block: int) -> np.ndarray:
        """New exit days of the given places, one row per deal of the block.

        In each step a place and its mirror image about a random point swap or
        stay, by a random bit that both share, so every step is a permutation.
        """
        unit = self.unit_of(places)
        size, at = self.sizes[unit], np.tile(places - self.starts[unit], (DEALS, 1))
        draw = np.random.default_rng((17, block))
        for _ in range(STEPS):
            mirror = draw.integers(0, self.sizes, (DEALS, len(self.sizes)))[:, unit] - at
            mirror += size * (mirror < 0)
            factor, shift = draw.integers(0, 1 << 64, (2, DEALS, len(self.sizes)), np.uint64)
            bit = np.maximum(at, mirror).astype(np.uint64) * factor[:, unit] + shift[:, unit]
            at = np.where(bit >> np.uint64(63), mirror, at)
        return self.days[np.searchsorted(self.ends, at + self.starts[unit], "right")]

    def chance(self, place: int, other: int, window: int) -> float:
        """How likely two leavers of the departments of these places leave within the window."""
        a, b = self.unit_of(np.array([place, other]))
        mine, theirs = self.unit == a, self.unit == b
        days, so_far = self.days[theirs], np.append(0, np.cumsum(self.counts[theirs]))
        close = (so_far[np.searchsorted(days, self.days[mine] + window, "right")]
                 - so_far[np.searchsorted(days, self.days[mine] - window, "left")])
        ways = float(self.counts[mine] @ close.astype(float))
        n, m = int(self.sizes[a]), int(self.sizes[b])
        return (ways - n) / (n * (n - 1)) if a == b else ways / (n * m)


def placed_leavers(employees: DataFrame) -> DataFrame:
    """Each leaver's department, exit day and place in a numbering that runs through the departments."""
    newest = newest_extract(employees.select("employee_id", "department", "status", "exit_date", "extracted_at"))
    people = newest.where(is_departed() & F.col("exit_date").isNotNull() & F.col("employee_id").isNotNull()).select(
        "employee_id", "department", F.unix_date("exit_date").alias("day"),
        F.pmod(F.xxhash64("employee_id"), F.lit(1024)).alias("slice"))
    before = Window.orderBy("department", "slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per department and slice, whatever the number of leavers.
    slices = people.groupBy("department", "slice").count().select(
        F.col("department").alias("of"), F.col("slice").alias("in"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("department", "slice").orderBy("employee_id"))
    numbered = people.withColumn("within", within)
    return numbered.join(slices, F.col("department").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in"))).select(
        "employee_id", "department", "day", (F.col("before") + F.col("within") - 1).alias("place"))


def shared_teams(members: DataFrame, folder: str) -> DataFrame:
    """Leavers by sets of teams that at least two of them share, with ``n``, the leavers of a set.

    ``sign`` is 1 for sets of odd size and -1 for others: added up with it, a
    pair counts once however many teams it shares. Larger sets are built only
    from people who share the smaller ones.
    """
    def keep(found: DataFrame, size: int) -> DataFrame:
        company = found.groupBy("teams").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return members.sparkSession.read.parquet(write_table(
            found.join(company, "teams").withColumn("sign", F.lit(1 if size % 2 else -1)),
            os.path.join(folder, f"sets_of_{size}")))

    single = level = keep(members.withColumn("teams", F.array("manager_id")).drop("manager_id"), 1)
    more = single.select(F.col("place"), F.col("teams")[0].alias("next"))
    every, size = single, 1
    while not level.isEmpty():
        size += 1
        level = keep(level.drop("n", "sign").join(more, "place").where(F.col("next") > F.element_at("teams", -1))
                     .withColumn("teams", F.array_append("teams", F.col("next"))).drop("next"), size)
        every = every.unionByName(level)
    return every


def pairs_by_department(groups: DataFrame) -> list:
    """(place, other place, pairs) per two departments, each named by a place in it."""
    counts = groups.groupBy("teams", "sign", "department").agg(
        F.count(F.lit(1)).alias("n"), F.min("place").alias("place"))
    others = counts.select("teams", F.col("department").alias("other"), F.col("n").alias("m"),
                           F.col("place").alias("other_place"))
    pairs = F.when(F.col("place") == F.col("other_place"), F.expr("n * (n - 1) div 2")).otherwise(F.expr("n * m"))
    return (counts.join(others, "teams").where("place <= other_place").groupBy("department", "other")
            .agg(F.min("place"), F.min("other_place"), F.sum(F.col("sign") * pairs)).drop("department", "other")
            .collect())


def close_pairs(groups: DataFrame, calendar: Calendar, windows: tuple[int, ...], team: int = TEAM) -> DataFrame:
    """(deal, window_days, n_close) of all deals; deal 0 is what really happened."""
    first, span = calendar.days.min(), np.ptp(calendar.days) + max(windows) + 1

    def days_of(row: dict, people: np.ndarray) -> np.ndarray:
        days = calendar.deal(people[:, 0], row["block"])
        if row["block"] == 0:
            days[0] = people[:, 1]
        return days - first

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                people = np.array([(p["place"], p["day"], p["team"], p["sign"]) for p in row["people"]], np.int64)
                _, start, group = np.unique(people[:, 2], return_index=True, return_inverse=True)
                key = group * span + days_of(row, people) + np.arange(DEALS)[:, None] * (len(start) * span)
                key = np.sort(key, axis=1).ravel()
                sign = people[start, 3][key // span % len(start)]
                for window in windows:
                    after = np.searchsorted(key, key + window, "right") - np.arange(1, len(key) + 1)
                    yield counted(row["block"], window, (after * sign).reshape(DEALS, -1).sum(axis=1))

    def counted(block: int, window: int, n_close: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(DEALS) + block * DEALS), pa.array(np.full(DEALS, window, np.int32)),
             pa.array(n_close.astype(np.int64))], ["deal", "window_days", "n_close"])

    def by_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                people = np.array([(p["place"], p["day"]) for p in row["people"]], np.int64)
                key, n = np.unique(days_of(row, people) + np.arange(DEALS)[:, None] * span, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), row[c])) for c in ("team", "sign")]
                    + [pa.array(key // span + row["block"] * DEALS), pa.array(key % span), pa.array(n)],
                    ["team", "sign", "deal", "day", "n"])

    spark = groups.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    people = groups.select(F.xxhash64("teams").alias("team"), F.col("sign").cast("long").alias("sign"),
                           "place", "day", "n")
    packs = people.where(F.col("n") <= team).count() // TEAM + 1

    def in_blocks(grouped: DataFrame) -> DataFrame:
        blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
        return grouped.select("*", blocks).repartition(tasks)

    small = in_blocks(people.where(F.col("n") <= team).groupBy(F.pmod("team", F.lit(packs)).alias("pack"))
                      .agg(F.collect_list(F.struct("place", "day", "team", "sign")).alias("people")))
    part = F.pmod(F.xxhash64("place"), F.ceil(F.col("n") / team)).alias("part")
    large = in_blocks(people.where(F.col("n") > team).groupBy("team", "sign", part)
                      .agg(F.collect_list(F.struct("place", "day")).alias("people")))
    days = (large.mapInArrow(by_day, "team long, sign long, deal long, day long, n long")
            .groupBy("team", "sign", "deal", "day").agg(F.sum("n").alias("n")))
    in_order = Window.partitionBy("team", "deal").orderBy("day")
    near = F.array(*[F.struct(F.lit(w).alias("window_days"), (F.col("sign") * (
        F.expr("n * (n - 1) div 2") + F.col("n") * F.coalesce(F.sum("n").over(in_order.rangeBetween(1, w)), F.lit(0))
    )).alias("n_close")) for w in windows])
    found = (small.mapInArrow(whole, "deal long, window_days int, n_close long")
             .unionByName(days.select("deal", near.alias("near")).select("deal", F.inline("near"))))
    return found.groupBy("deal", "window_days").agg(F.sum("n_close").alias("n_close"))


def exits_that_spread(employees: DataFrame, lines: DataFrame, folder: str, windows: tuple[int, ...] = WINDOWS,
                      team: int = TEAM) -> DataFrame:
    """Per window, pairs of leavers of one team that left within it, against chance.

    A leaver's newest extract counts; a team is a manager and all who report to
    them. ``expected_close`` is exact, ``p_value`` comes from random deals.
    Without any pair all counts are 0, the ratio is NULL and the p-value 1.
    Leavers per department and day are kept on the driver, nothing else is.
    Work tables go below ``folder``.
    """
    spark = employees.sparkSession
    people = spark.read.parquet(write_table(placed_leavers(employees), os.path.join(folder, "leavers")))
    groups = shared_teams(people.join(teams_with_managers(lines), "employee_id").drop("employee_id"), folder)
    pairs, found = pairs_by_department(groups), {}
    if pairs:
        calendar = Calendar(people.groupBy("department", "day").count().orderBy("department", "day").collect())
        real = F.max(F.when(F.col("deal") == 0, F.col("n_close"))).over(Window.partitionBy("window_days"))
        found = {r[0]: r[1:] for r in close_pairs(groups, calendar, windows, team).withColumn("real", real)
                 .where("deal > 0").groupBy("window_days").agg(
                     F.max("real"), F.avg((F.col("n_close") >= F.col("real")).cast("int"))).collect()}
    rows = []
    for window in windows:
        n_close, p_value = found.get(window, (0, 1.0))
        expected = float(sum(n * calendar.chance(a, b, window) for a, b, n in pairs if n))
        rows.append((window, sum(n for *_, n in pairs), n_close, expected,
                     n_close / expected if expected else None, p_value))
    return spark.createDataFrame(rows, "window_days int, n_pairs long, n_close long, expected_close double, "
                                       "ratio double, p_value double")


def run_exits_that_spread_in_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do people of one team leave closer together than chance would have it?"""
    return exits_that_spread(read_table(spark, data_dir, S.EMPLOYEES), read_stored(spark, data_dir, "reporting_lines"),
                             job_folder(spark, "exit_spread"))
