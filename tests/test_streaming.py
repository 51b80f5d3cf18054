"""Streaming jobs: results after a stop and restart equal the batch reports."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staffscope.operators.aggregates import engagement_trend, exit_characteristics
from staffscope.operators.enrich import survey_response_rate
from staffscope.sources.tables import read_table
from staffscope.streaming import jobs
from tests.compare import assert_same_rows
from tests.rows import exit_row, frame, survey


def _split_into(src: str, folder: str, table: str, parts: int, extra_copy: bool = False):
    """Write the table as ``parts`` files (plus an optional re-sent copy of part 0)."""
    data = pq.read_table(src)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = data.slice(i * step, step)
        paths.append((os.path.join(folder, f"{table}-{i:03d}.parquet"), chunk))
    if extra_copy:
        paths.append((os.path.join(folder, f"{table}-resent.parquet"), data.slice(0, step)))
    return paths


def _land(path_and_chunk):
    path, chunk = path_and_chunk
    pq.write_table(chunk, path)


@pytest.fixture
def folders(scratch_dir):
    names = ["source", "table", "checkpoint"]
    out = {n: os.path.join(scratch_dir, n) for n in names}
    os.makedirs(out["source"])
    return out


def test_engagement_trend_survives_restart(spark, sf_small, folders):
    files = _split_into(os.path.join(sf_small, "engagement.parquet"), folders["source"],
                        "engagement", 3)
    _land(files[0])
    jobs.start_engagement_trend(spark, folders["source"], folders["table"], folders["checkpoint"])
    for f in files[1:]:
        _land(f)
    jobs.start_engagement_trend(spark, folders["source"], folders["table"], folders["checkpoint"])
    got = jobs.engagement_trend_table(spark, folders["table"])
    want = engagement_trend(read_table(spark, sf_small, "engagement"))
    assert_same_rows(got.collect(), [tuple(r) for r in want.collect()])


def test_response_rates_survive_restart(spark, sf_small, folders):
    files = _split_into(os.path.join(sf_small, "engagement.parquet"), folders["source"],
                        "engagement", 4)
    for f in files[:2]:
        _land(f)
    # Compacting after every batch makes the second run read snapshot + batches.
    jobs.start_survey_response_rates(spark, folders["source"], folders["table"],
                                     folders["checkpoint"], compact_every=1)
    for f in files[2:]:
        _land(f)
    jobs.start_survey_response_rates(spark, folders["source"], folders["table"],
                                     folders["checkpoint"], compact_every=1)
    assert os.path.isdir(os.path.join(folders["table"], "_snapshots"))
    got = jobs.survey_response_rates_table(spark, folders["table"])
    want = survey_response_rate(read_table(spark, sf_small, "engagement"))
    assert_same_rows(got.collect(), [tuple(r) for r in want.collect()])


def test_dedupe_delivers_each_response_once(spark, sf_small, folders):
    files = _split_into(os.path.join(sf_small, "engagement.parquet"), folders["source"],
                        "engagement", 3, extra_copy=True)
    _land(files[0])
    jobs.start_dedupe_survey_responses(spark, folders["source"], folders["table"],
                                       folders["checkpoint"])
    for f in files[1:]:
        _land(f)
    jobs.start_dedupe_survey_responses(spark, folders["source"], folders["table"],
                                       folders["checkpoint"])
    got = spark.read.parquet(folders["table"])
    source = read_table(spark, sf_small, "engagement")
    assert got.count() == source.select("response_id").distinct().count()
    assert got.groupBy("response_id").count().where(F.col("count") > 1).count() == 0


def test_exit_characteristics_survive_restart(spark, sf_small, folders):
    files = _split_into(os.path.join(sf_small, "attrition_log.parquet"), folders["source"],
                        "attrition_log", 2)
    _land(files[0])
    jobs.start_exit_characteristics(spark, folders["source"], folders["table"],
                                    folders["checkpoint"])
    _land(files[1])
    jobs.start_exit_characteristics(spark, folders["source"], folders["table"],
                                    folders["checkpoint"])
    got = jobs.read_current(spark, folders["table"], ["field", "value"])
    want = exit_characteristics(read_table(spark, sf_small, "attrition_log"))
    assert_same_rows(got.collect(), [tuple(r) for r in want.collect()])


def test_keyed_table_snapshot_and_replay(spark, scratch_dir):
    from staffscope.streaming.keyed_table import compact, read_current, upsert_batch
    path = os.path.join(scratch_dir, "keyed")
    schema = "k long, v long"
    upsert_batch(spark.createDataFrame([(1, 10), (2, 20)], schema), path, 0)
    upsert_batch(spark.createDataFrame([(2, 21), (3, 30)], schema), path, 1)
    compact(spark, path, ["k"], 1)
    upsert_batch(spark.createDataFrame([(3, 31)], schema), path, 2)
    upsert_batch(spark.createDataFrame([(3, 31)], schema), path, 2)      # replayed batch
    got = sorted(tuple(r) for r in read_current(spark, path, ["k"]).collect())
    assert got == [(1, 10), (2, 21), (3, 31)]
    before = sorted(tuple(r) for r in read_current(spark, path, ["k"], upto=1).collect())
    assert before == [(1, 10), (2, 21), (3, 30)]


@pytest.mark.parametrize("job,table", [
    (jobs.run_stream_engagement_trend, "engagement"),
    (jobs.run_stream_survey_response_rates, "engagement"),
    (jobs.run_stream_dedupe_survey_responses, "engagement"),
    (jobs.run_stream_exit_characteristics, "attrition_log")])
def test_streams_start_on_empty_tables(spark, scratch_dir, job, table):
    """No rows at first; a later run with the same store picks up what arrived."""
    source, store = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "store")
    path = os.path.join(source, f"{table}.parquet")
    frame(spark, table, []).write.parquet(path)
    assert job(spark, source, store=store).collect() == []
    row = survey(1, 1, True, response_id=5) if table == "engagement" else exit_row(1)
    frame(spark, table, [row]).write.mode("append").parquet(path)
    assert job(spark, source, store=store).count() == (1 if table == "engagement" else 3)
