"""Landed files of any content become rows; tied versions are told apart for tables stored as folders."""

import tempfile
import time
from datetime import datetime
from pathlib import Path

from matchlake.plans import storage
from matchlake.sources import tables
from matchlake.streaming import ingest


def test_tied_versions_of_a_folder_table(spark):
    folder = tempfile.mkdtemp(prefix="run-folder-", dir="/tmp")
    moment = datetime(2024, 5, 1)
    rows = [("a/1.json", moment, '{"general": {"matchId": 1}, "x": %d}' % n) for n in (1, 2)]
    spark.createDataFrame(rows, tables.MATCH_DOCUMENTS).write.parquet(f"{folder}/match_documents.parquet")
    got = ingest.stream_match_ingest(spark, folder, "match_documents.parquet", tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"))
    assert sorted(row.is_latest for row in got.collect()) == [False, True]


def test_landed_bodies_take_one_line(spark):
    out = tempfile.mkdtemp(prefix="run-land-", dir="/tmp")
    landed = spark.createDataFrame([("T/2024_2025/1.json", '{"a":\r\n 1,\n"b": 2}')], "landing_key string, body string")
    storage.land(landed, out)
    assert [row.value for row in spark.read.text(f"{out}/T/2024_2025/1.json").collect()] == ['{"a":  1, "b": 2}']
