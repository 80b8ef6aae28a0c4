import os
import tempfile

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from matchlake.operators import extraction, features
from matchlake.sources import tables
from matchlake.streaming import ingest
from tests.conftest import data_dir
from tests.helpers import spark_rows


def split_by_loaded_at(src_root, name, order_col, parts):
    """Lay one table out as several files, in arrival order, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-stream-src-", dir="/tmp")
    table = pq.read_table(f"{src_root}/{name}.parquet").sort_by(order_col)
    step = max(1, table.num_rows // parts + 1)
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), os.path.join(folder, f"part-{i:08d}.parquet"))
    return folder


def test_league_table_stream_equals_batch_and_restarts(spark):
    root = data_dir("sf0.001")
    src = split_by_loaded_at(root, "match_documents", "loaded_at", 4)
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    got = ingest.stream_league_table(spark, src, "*.parquet", work, max_files_per_trigger=1)
    want = features.league_table(tables.match_documents(spark, root))
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)
    again = ingest.stream_league_table(spark, src, "*.parquet", work, max_files_per_trigger=1)
    assert spark_rows(again, want.columns) == spark_rows(want, want.columns)


def test_fixture_status_stream_equals_batch(spark):
    root = data_dir("odd")
    src = split_by_loaded_at(root, "fixture_payloads", "fetched_at", 3)
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    got = ingest.stream_fixture_status(spark, src, "*.parquet", work, max_files_per_trigger=1)
    want = extraction.league_fixtures(tables.fixture_payloads(spark, root))
    cols = ["fixture_id", "fetched_at", "finished", "cancelled", "score_str"]
    assert spark_rows(got, cols) == spark_rows(want, cols)

    # newly finished fixtures lead to the same refetch list as all fixture lists at once
    stored = spark.read.parquet(f"{work}/newly_finished")
    assert stored.count() == stored.select("fixture_id").distinct().count()
    configs, documents, run_ts = tables.team_configs(spark, root), tables.match_documents(spark, root), F.lit("2025-01-01").cast("timestamp")
    fed = extraction.late_reprocess_window_from(configs, ingest.newly_finished_fixtures(spark, work), documents, run_ts)
    full = extraction.late_reprocess_window(configs, tables.fixture_payloads(spark, root), documents, run_ts)
    assert spark_rows(fed, full.columns) == spark_rows(full, full.columns) and full.count()
    last = stored.agg(F.max("batch")).first()[0]
    assert ingest.newly_finished_fixtures(spark, work, last).count() == stored.where(F.col("batch") == last).count()


def test_match_ingest_versions(spark):
    root = data_dir("odd")
    src = split_by_loaded_at(root, "match_documents", "loaded_at", 3)
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    got = ingest.stream_match_ingest(spark, src, "*.parquet", work, max_files_per_trigger=1)
    rows = got.collect()
    latest = {}
    for r in rows:
        latest[r["match_id"]] = latest.get(r["match_id"], 0) + int(r["is_latest"])
    assert set(latest.values()) == {1}
    batch = spark.read.parquet(src)
    first = ingest.versions_table(ingest.match_versions_stream(batch)[0], batch)
    cols = ["match_id", "first_loaded_at", "source_file", "version", "is_latest"]
    assert spark_rows(got, cols) == spark_rows(first, cols)
    assert os.path.isdir(os.path.join(work, "quarantine"))


def test_stored_league_table_follows_the_stream(spark):
    root = data_dir("odd")
    src = split_by_loaded_at(root, "match_documents", "loaded_at", 3)
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    got = ingest.stream_league_table(spark, src, "*.parquet", work, max_files_per_trigger=1)
    stored = spark.read.parquet(os.path.join(work, "league_table"))
    assert spark_rows(stored, got.columns) == spark_rows(got, got.columns)


def test_version_ties_go_to_the_greater_body(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1, 6, 0)
    # Made-up landings: two bodies of match 7 first land at the same time.
    rows = [("raw/json/A/2023_2024/7.json", t, '{"general": {"matchId": 7}, "v": 1}'),
            ("raw/json/B/2023_2024/7.json", t, '{"general": {"matchId": 7}, "v": 2}'),
            ("raw/json/A/2023_2024/8.json", t, '{"general": {"matchId": 8}}'),
            ("raw/json/A/2023_2024/8.json", t + dt.timedelta(days=1), '{"general": {"matchId": 8}, "v": 3}')]
    docs = spark.createDataFrame(rows, "source_file string, loaded_at timestamp, body string")
    got = {(r["match_id"], r["source_file"], r["version"], r["is_latest"])
           for r in ingest.versions_table(ingest.match_versions_stream(docs)[0], docs).collect()}
    assert got == {(7, "raw/json/A/2023_2024/7.json", 1, False), (7, "raw/json/B/2023_2024/7.json", 1, True),
                   (8, "raw/json/A/2023_2024/8.json", 1, False), (8, "raw/json/A/2023_2024/8.json", 2, True)}


def test_fixture_stream_reads_a_table_stored_as_a_folder(spark):
    root = data_dir("odd")
    stored = tempfile.mkdtemp(prefix="run-stream-folder-", dir="/tmp")
    tables.fixture_payloads(spark, root).repartition(3).write.parquet(f"{stored}/fixture_payloads.parquet")
    cols = ["fixture_id", "fetched_at", "finished", "cancelled", "score_str"]
    got = [spark_rows(ingest.stream_fixture_status(
        spark, source, "fixture_payloads.parquet", tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")), cols)
        for source in (root, stored)]
    assert got[0] == got[1] and got[0]
