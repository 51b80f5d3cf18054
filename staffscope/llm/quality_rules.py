"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a Spark expression over the whole text, so a document is
judged where it is read: nothing shuffles and no Python runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm.storage import WORD, read_columns

#: Words in a window whose repetition counts as repeated text.
WINDOW = 5

#: Frequent function words of English, German, French and Spanish, then of Italian,
#: Portuguese, Dutch, Scandinavian languages, Finnish, Indonesian, Swahili and Tagalog.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on that the this to was with "
    "als auf auch das dem den der des die ein eine er für ich im ist mit nicht sie und von zu "
    "au aux dans de du elle en est et il la le les ne pas par pour que qui un une "
    "como con del el es los las mas no para por se su sus y o "
    "che di della non per si sono è os da do das dos em não uma com het een van dat op te niet zijn voor met "
    "och att det som på är av för til og ikke med jeg har ja on ei että oli "
    "dan yang itu dengan untuk tidak ini dari na ya wa kwa ni katika ang ng sa mga ay"
).split()


#: All but letters that English, German, French and Spanish do not use.
USUAL = r"[A-Za-zªºÀ-ÂÄÆ-ÏÑÓÔÖÙ-Üß-âäæ-ïñóôöù-üÿŒœŸẞ\P{L}]+"

#: All but letters of scripts that put no spaces between words.
SPACED = r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]+"


@dataclass(frozen=True)
class Rule:
    """A measure and the range that a good document keeps to; None is open.

    ``from_words`` exempts shorter documents, whose ratios say little.
    ``unless`` names a count of letters; a document in which they are more
    than ``share`` of all characters is in a language that the rule does not cover.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    unless: str | None = None
    share: float = 0.0


#: The thresholds in force unless a caller passes others.
RULES = (
    Rule("mean_word_length", least=1.5, most=20.0, unless="n_unspaced", share=0.1),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02, from_words=50, unless="n_unusual", share=0.01),
    Rule("dup_line_ratio", most=0.5),
)


def _with_measures(docs: DataFrame, extra: list[str]) -> DataFrame:
    """Counts per document; each array is a column of its own, built once."""
    words = docs.select(
        *extra, "text",
        F.coalesce(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
                   F.array().cast("array<string>")).alias("_words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        F.regexp_replace("text", USUAL, "").alias("_unusual"))
    windows = words.select(
        *extra, "text", "_words", "_lines", "_unusual",
        F.slice(
            F.transform("_words", lambda w, i: F.xxhash64(
                w, *(F.get("_words", i + k) for k in range(1, WINDOW)))),
            F.lit(1), F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))).alias("_windows"))
    ordered = windows.select(
        *extra, "text", "_words", "_lines", "_unusual",
        F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
               F.sort_array(F.transform("_windows", lambda h, i: F.struct(
                   h.alias("hash"), i.alias("at"))))).alias("_ordered"))

    def seen_twice(item: Column, i: Column) -> Column:
        same = lambda k: F.coalesce(F.get("_ordered", k)["hash"] == item["hash"], F.lit(False))
        return same(i - 1) | same(i + 1)

    starts = F.array_sort(F.transform(F.filter("_ordered", seen_twice), lambda x: x["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, at: F.struct(
            (acc["n"] + at + WINDOW - F.greatest(at, acc["end"])).alias("n"),
            (at + WINDOW).alias("end")))["n"]
    n_lines = F.coalesce(F.size("_lines"), F.lit(0))
    # A filter on the result would be moved below these steps and repeat them for
    # every word. It cannot pass what depends on the task, so this true condition stops it.
    n_words = F.when(F.spark_partition_id() >= 0, F.size("_words")).cast("long")
    return ordered.select(
        *extra,
        n_words.alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")), F.lit(0))
        .cast("long").alias("n_symbols"),
        F.when(F.col("_lines").isNull(), 0)
        .otherwise(F.size("_lines") - F.size(F.array_distinct("_lines")))
        .cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.when(n_lines > 0, n_lines).otherwise(0).cast("long").alias("n_lines"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.coalesce(F.length("_unusual"), F.lit(0)).alias("n_unusual"),
        F.coalesce(F.length(F.regexp_replace("_unusual", SPACED, "")), F.lit(0)).alias("n_unspaced"))


def _breaks(rule: Rule) -> Column:
    value = F.col(rule.measure)
    out = F.lit(False)
    if rule.least is not None:
        out = out | (value < rule.least)
    if rule.most is not None:
        out = out | (value > rule.most)
    if rule.unless:
        out = out & (F.col(rule.unless) <= rule.share * F.col("word_chars"))
    return F.coalesce(out, F.lit(False)) & (F.col("n_words") >= rule.from_words)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns the ``keep`` columns, the counts, ``base_failed`` (under 10 words,
    or over a fifth of the words in repeated five-word windows), the ratios,
    ``broken`` (measures outside their range), ``kept`` (neither) and
    ``suitable``: the same verdict, but where a script has no spaces, two
    letters count as a word. A NULL text has no words and fails like an empty
    one. Repeated rows are judged alike.
    """
    counted = _with_measures(docs, list(keep))
    n = F.when(F.col("n_words") > 0, F.col("n_words"))
    lines = F.when(F.col("n_lines") > 0, F.col("n_lines"))
    measured = counted.select(
        "*",
        ((F.col("n_words") < 10)
         | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        (F.col("word_chars") / n).alias("mean_word_length"),
        (F.col("n_symbols") / n).alias("symbol_ratio"),
        (F.col("n_stop_words") / n).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / lines).alias("dup_line_ratio"))
    broken = F.array_compact(F.array(*(F.when(_breaks(r), F.lit(r.measure)) for r in rules)))
    judged = measured.select("*", broken.alias("broken"))
    enough = F.col("n_words") + F.col("n_unspaced") / 2 >= 10
    repeats = 100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    sound = F.size("broken") == 0
    return judged.select("*", (~F.col("base_failed") & sound).alias("kept"),
                         (enough & ~repeats & sound).alias("suitable"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "broken")
