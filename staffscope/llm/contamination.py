"""Benchmark items in training documents, found with a positional inverted index.

The index holds a posting (document, position, term) for every word of the
corpus that some benchmark item uses. A phrase is looked up from its two rarest
words: their lists are shifted by the words' places in the phrase and
intersected, and only where both agree are the lists of the other words read.
Everything is a Spark expression; no list is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.llm.storage import read_columns, stored

#: Successive words of an item whose occurrence counts.
WINDOW = 10

#: Positions of a document that are looked up together.
BLOCK = 64

#: Everything but digits, a-z and characters beyond ASCII parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    """The words of a text, A-Z lower-cased, between an empty one at either end.

    So the first word is at position 1 and the last empty one tells the length.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.split(F.concat(F.lit(" "), lower, F.lit(" ")), BETWEEN_WORDS)


def _located(texts: DataFrame, key: str, name: str) -> DataFrame:
    """(key, name, pos, word) of all texts; ``key`` numbers the rows."""
    return (texts.select(F.monotonically_increasing_id().alias(key), name, "text")
            .select(key, name, F.posexplode(_words("text")).alias("pos", "word")).where("pos > 0"))


def index_words(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Store the postings (doc, doc_id, pos, term) of the words in ``terms``.

    ``terms`` maps each word to its number; the empty word must be among them,
    as its posting closes every document.
    """
    return stored(_located(docs, "doc", "doc_id").join(terms, "word")
                  .select("doc", "doc_id", "pos", "term"), "postings")


def _anchors(item_terms: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """The two rarest words of every window of an item, with the stretch of windows they serve.

    A window with a word that no document holds has none.
    """
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("item").orderBy("pos").rowsBetween(0, window - 1)
    rare = F.sort_array(F.collect_list(F.struct("n", "pos", "term")).over(ahead))
    windows = (item_terms.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
               .select("item", "pos", "size", rare.alias("rare"))
               .where((F.size("rare") == F.col("size")) & (F.get("rare", F.lit(0))["n"] > 0)))
    first, second = F.get("rare", F.lit(0)), F.coalesce(F.get("rare", F.lit(1)), F.get("rare", F.lit(0)))
    return (windows.groupBy("item", first.alias("first"), second.alias("second"))
            .agg(F.min("pos").alias("low"), F.max(F.col("pos") + F.col("size") - 1).alias("high"))
            .withColumn("anchor", F.monotonically_increasing_id()))


def find_phrases(postings: DataFrame, item_terms: DataFrame, window: int = WINDOW,
                 slack: int = 0) -> DataFrame:
    """Stretches of documents that hold ``window`` successive words of an item.

    ``item_terms`` has item, pos, term and ``size``, the words of the item's windows.
    With ``slack`` each word may lie up to so many places off, which finds
    passages with words put in, left out or exchanged. Returns doc, item,
    first and last (positions in the document); stretches may overlap.
    """
    def loose(df: DataFrame, column: str) -> DataFrame:
        if not slack:
            return df
        shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
        return df.withColumn("_shift", shifts).withColumn(column, F.col(column) + F.col("_shift")).drop("_shift")

    anchors = stored(_anchors(item_terms, postings, window), "anchors")
    wanted = lambda word, role: anchors.select("anchor", F.col(word)["term"].alias("term"),
                                               F.col(word)["pos"].alias("place"), F.lit(role).alias("role"))
    shifted = lambda word, role: postings.join(wanted(word, role), "term").select(
        "doc", "anchor", (F.col("pos") - F.col("place")).alias("start"), "role")
    agreeing = (shifted("first", 1).unionByName(loose(shifted("second", 2), "start"))
                .groupBy("doc", "anchor", "start").agg(F.bit_or("role").alias("roles")).where("roles = 3"))
    agreeing = stored(agreeing.join(anchors.select("anchor", "item", "low", "high"), "anchor")
                      .groupBy("doc", "item", "start").agg(
        (F.min(F.col("start") + F.col("low")) - slack).alias("from"),
        (F.max(F.col("start") + F.col("high")) + slack).alias("to")), "phrase-starts")
    # Joined by blocks of positions, so that a long document is no hot key.
    block = lambda column: F.floor(F.col(column) / BLOCK)
    near = agreeing.withColumn("block", F.explode(F.sequence(block("from"), block("to"))))
    read = (postings.select("doc", "pos", "term", block("pos").alias("block")).join(near, ["doc", "block"])
            .where(F.col("pos").between(F.col("from"), F.col("to")))
            .select("doc", "item", "start", "pos", "term", (F.col("pos") - F.col("start")).alias("shifted")))
    met = read.join(loose(item_terms.select("item", "term", "size", F.col("pos").alias("place"),
                                            F.col("pos").alias("shifted")), "shifted"), ["item", "shifted", "term"])
    if slack:
        met = met.groupBy("doc", "item", "start", "place", "size").agg(F.min("pos").alias("pos"))
    # Successive places of an item have a constant difference from their rank.
    rank = F.row_number().over(Window.partitionBy("doc", "item", "start").orderBy("place"))
    return (met.withColumn("run", F.col("place") - rank)
            .groupBy("doc", "item", "start", "run", "size")
            .agg(F.count("*").alias("n"), F.min("pos").alias("first"), F.max("pos").alias("last"))
            .where(F.col("n") >= F.col("size")).select("doc", "item", "first", "last"))


def mark_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Which documents hold passages of which benchmark items.

    An item with fewer than ``window`` words counts where all of them follow
    each other. Returns a row for every row of ``docs``: doc_id, n_words,
    n_hit (words inside any occurrence), item_ids (sorted as text) and
    ``contaminated``. Texts that are NULL or have no words hold nothing and
    are held by nothing. Items without an id mark words but are not listed;
    items that share an id are listed once.
    """
    item_words = stored(_located(items.select("item_id", "text").distinct(), "item", "item_id"), "items")
    words = item_words.select("word").unionByName(
        docs.sparkSession.range(1).select(F.lit("").alias("word"))).distinct()
    terms = stored(words.select("word", F.when(F.col("word") != "", F.monotonically_increasing_id())
                                .otherwise(-1).alias("term")), "terms")
    postings = index_words(docs, terms)
    item_terms = stored(
        item_words.where("word != ''").join(terms, "word").select("item", "item_id", "pos", "term", F.least(
            F.lit(window), F.count("*").over(Window.partitionBy("item"))).alias("size")), "item-terms")
    found = find_phrases(postings, item_terms.drop("item_id"), window, slack).join(
        item_terms.select("item", F.col("item_id").cast("string").alias("item_id")).distinct(), "item")
    before = F.max("last").over(Window.partitionBy("doc").orderBy("first", "last")
                                .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("last") - F.greatest(F.col("first") - 1, F.coalesce(before, F.lit(0))), F.lit(0))
    hits = found.select("doc", "item_id", fresh.alias("fresh")).groupBy("doc").agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return postings.where("term = -1").join(hits, "doc", "left").select(
        "doc_id", (F.col("pos") - 1).cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (n_hit > 0).alias("contaminated"))


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of benchmark items in every document."""
    found = mark_contamination(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                               read_columns(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
