"""Mixing sources to target weights by capped water-filling.

Each source wants a share of the mix in proportion to its weight but cannot
be repeated beyond a number of epochs. What a capped source cannot give is
spread over the others by weight. The documents then fill their source's
target with whole repetitions and one partial one in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.llm.storage import WORD, read_columns, stored

#: Slices of the seeded order of a source. Running totals go over slices first,
#: so that no task has to walk through all documents of a large source.
SLICES = 4096


def word_count(text: str = "text") -> Column:
    """Words of a text; none for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Clamping and resharing until no source exceeds its cap ends at
    ``least(cap, level * weight)`` with one common level. Taking the sources
    in the order in which they reach their caps, the level that the sources
    from each one on would share is highest at the first that is not capped.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = sources.select(
        "*", ((total - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
              / F.sum("weight").over(rest)).alias("_level"))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return levels.select(
        "source", "source_size",
        F.least(cap, F.max("_level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0),
                share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Plan how much of each document the mix takes.

    ``docs`` has doc_id, source and size. Sources sorted by code point, NULL
    last, get ``weights`` in turn; together they are to fill ``share`` times
    all sizes, none over ``max_epochs`` times its own. Returns doc_id, size,
    source, source_size, target, ``epochs`` (whole repetitions), ``part``
    (words of one more, partial repetition) and ``taken``. The same rows,
    seed and parameters always give the same plan; rows without an id or
    with a repeated one are documents of their own.
    """
    docs = stored(docs.select("doc_id", "source", "size"), "source-mixing")
    docs = docs.select("*", F.xxhash64(F.lit(seed), "doc_id", "size").alias("_order"))
    docs = docs.select("*", F.pmod("_order", F.lit(SLICES)).alias("_slice"))
    slices = docs.groupBy("source", "_slice").agg(F.sum("size").alias("_slice_size"))
    ranked = (slices.groupBy("source").agg(F.sum("_slice_size").alias("source_size"))
              .select("*", F.row_number().over(
                  Window.orderBy(F.asc_nulls_last("source"))).alias("_rank")))
    weight = F.get(F.array(*map(F.lit, map(float, weights))),
                   F.pmod(F.col("_rank") - 1, F.lit(len(weights))))
    everything = Window.orderBy("_rank").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    targets = water_fill(
        ranked.select("*", weight.alias("weight"),
                      (F.sum("source_size").over(everything) * F.lit(float(share))).alias("_total")),
        F.col("_total"), max_epochs)

    # Words that the partial repetition still has to give when a slice begins.
    so_far = (Window.partitionBy("source").orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    t = targets.withColumnRenamed("source", "_source")
    plan = (slices.select("*", F.coalesce(F.sum("_slice_size").over(so_far), F.lit(0))
                          .alias("_before"))
            .join(t, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .select("*", F.when(F.col("source_size") > 0,
                                F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0).alias("epochs")))
    plan = plan.select(
        F.col("source").alias("_source"), F.col("_slice").alias("_in"), "_slice_size",
        "source_size", "target", "epochs",
        (F.round("target") - F.col("epochs") * F.col("source_size") - F.col("_before"))
        .cast("long").alias("_left"))
    joined = docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))
                       & (F.col("_slice") == F.col("_in")))
    # Only the slice in which the target is met needs the order of its documents.
    split = (F.col("_left") > 0) & (F.col("_left") < F.col("_slice_size"))
    columns = ["doc_id", "size", "source", "source_size", "target", "epochs"]
    whole = joined.where(~split).select(
        *columns, F.when(F.col("_left") > 0, F.col("size")).otherwise(0).alias("part"))
    within = (Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    met = joined.where(split).select(
        *columns, F.greatest(F.lit(0), F.least(
            F.col("size"), F.col("_left") - F.coalesce(F.sum("size").over(within), F.lit(0))))
        .alias("part"))
    return whole.unionByName(met).select(
        "*", (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"))


def repeat_documents(docs: DataFrame, **parameters) -> DataFrame:
    """The mixed corpus: every document as often as its source's target asks.

    A partial repetition becomes a whole one if at least half of the document
    is in it, so texts stay complete. All columns of ``docs`` stay.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    plan = mix_sources(sized, **parameters).select(
        F.col("doc_id").alias("id"), F.col("source").alias("of"), "size",
        (F.col("epochs") + F.when((F.col("part") > 0) & (2 * F.col("part") >= F.col("size")), 1)
         .otherwise(0)).cast("int").alias("times"))
    # Rows that agree in id, source and size are interchangeable: they share their repetitions.
    plan = plan.groupBy("id", "of", "size").agg(F.max("times").alias("times"))
    # Whole rows travel in one column, so that their columns may have any name.
    return (docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", word_count().alias("n"))
            .join(plan, F.col("doc_id").eqNullSafe(F.col("id"))
                  & F.col("source").eqNullSafe(F.col("of")) & (F.col("n") == F.col("size")))
            .where(F.col("times") > 0)
            .select("document", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
            .select("document.*"))


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "source", "text")
    return mix_sources(docs.select("doc_id", "source", word_count().alias("size"))).select(
        "doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"),
        "source", "epochs", "part")
