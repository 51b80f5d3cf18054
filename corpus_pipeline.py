"""Prepares a document corpus for training, from raw texts to token ids.

Every stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read again as the next stage's documents, so a failed stage can be
repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm.byte_bpe import encode_documents
from staffscope.llm.near_duplicates import drop_near_duplicates
from staffscope.llm.pseudonyms import pseudonymise_documents, secret_key
from staffscope.llm.quality_rules import judge_quality
from staffscope.llm.source_mixing import repeat_documents
from staffscope.llm.storage import stored
from staffscope.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject.

    NULL and empty texts have too few words and go. Repeated rows are judged
    alike, so all of them stay or go.
    """
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return judge_quality(whole, keep=("document",)).where("suitable").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word sequences.

    The smallest doc_id of a group stays, and of rows that repeat it one. Texts that
    are NULL or have no words are like no other and stay.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data.

    NULL and empty texts stay as they are. Repeated rows get equal pseudonyms.
    """
    return pseudonymise_documents(docs, secret_key(spark), kinds=None)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their weights.

    Documents without a source are a source of their own. Texts without words
    fill no target and may go. Repeated rows are repeated alike.
    """
    return repeat_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every row; NULL and empty texts have none."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("source mixing", balance_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
