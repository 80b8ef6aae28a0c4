import json
import os
import pathlib
import tempfile

import pytest

from pyspark.sql import functions as F

from matchlake.operators import collections, documents, features, staging
from matchlake.plans import storage
from matchlake.sources import tables
from tests.helpers import spark_rows
from tests.conftest import data_dir

RUN_TS = "2030-01-01 00:00:00"


def fresh(label):
    return tempfile.mkdtemp(prefix=f"run-{label}-", dir="/tmp")


def test_season_datasets_round_trip_and_partial_rewrite(spark):
    md = tables.match_documents(spark, data_dir("sf0.001"))
    root = fresh("seasons")
    counts = {(r["dataset"], r["season"]): r["row_count"]
              for r in storage.write_partitioned_parquet(md, root, RUN_TS).collect()}
    back = spark.read.parquet(f"{root}/matches").drop("season")
    cols = [c for c in back.columns if c != "home_lineup" and c != "away_lineup"]
    assert spark_rows(back, cols) == spark_rows(staging.fact_matches(md, RUN_TS), cols)
    assert sum(v for (d, _), v in counts.items() if d == "shots") == collections.fact_shots(md).count()
    season = next(s for (d, s) in counts if d == "matches" and s is not None)
    partitions = [p for p in os.listdir(f"{root}/matches") if p.startswith("season=")]
    before = {p: sorted(os.listdir(f"{root}/matches/{p}")) for p in partitions}
    out = {r["dataset"]: r["row_count"] for r in storage.reprocess_season(md, root, season, RUN_TS).collect()}
    assert out["matches"] == counts[("matches", season)]
    after = {p: sorted(os.listdir(f"{root}/matches/{p}")) for p in before}
    changed = [p for p in before if before[p] != after[p]]
    assert len(changed) == 1


def test_upsert_batches_equal_full_load_and_are_idempotent(spark):
    md = tables.match_documents(spark, data_dir("sf0.001"))
    root = fresh("upsert")
    day = F.to_date("loaded_at")
    dates = sorted(r["d"] for r in md.select(day.alias("d")).distinct().collect())
    third = dates[len(dates) // 3]
    storage.upsert_into(root, md.where(day >= third))
    storage.upsert_into(root, md.where(day < third))
    files = lambda: {path.relative_to(root): path.stat().st_mtime_ns for path in pathlib.Path(root).glob("batch=*/*.parquet")}
    before = files()
    storage.upsert_into(root, md.where(day == third))
    assert {path.parts[0] for path in before.keys() ^ files().keys()} == {f"batch={third}"}
    assert all(files()[path] == time for path, time in before.items() if path.parts[0] != f"batch={third}")
    current = documents.current_documents(md, with_counts=False)
    facts = staging.fact_matches(md)
    want = current.join(facts, "match_id").select(*storage.MATCH_STATE_COLUMNS)
    columns = storage.MATCH_STATE_COLUMNS
    assert spark_rows(storage.stored_matches(spark, root), columns) == spark_rows(want, columns)
    storage.upsert_into(fresh("nothing") + "/table", md.limit(0))


def test_landing_leaves_one_file_of_one_line_per_key(spark):
    root = data_dir("sf0.001")
    landing = fresh("landing")
    args = (tables.team_configs(spark, root), tables.fixture_payloads(spark, root), tables.match_documents(spark, root))
    landed = storage.landed_documents(*args).cache()
    storage.land(landed.withColumn("body", F.lit("{}")), landing)
    storage.land(landed, landing)
    bodies = {r.landing_key: r.body for r in landed.collect()}
    found = {str(path.relative_to(landing)): path.read_text() for path in pathlib.Path(landing).rglob("*") if path.is_file()}
    assert found.keys() == bodies.keys() and len(bodies) == landed.count()
    assert all("\n" not in text and json.loads(text) == json.loads(bodies[key]) for key, text in found.items())


def test_match_features_law(spark):
    md = tables.match_documents(spark, data_dir("sf0.001"))
    feats = features.match_features(md)
    assert feats.count() == features.team_match_results(md).count()


def test_reprocessing_clears_a_season_without_rows(spark):
    md = tables.match_documents(spark, data_dir("sf0.001"))
    root = fresh("withdrawn")
    counts = storage.write_partitioned_parquet(md, root, RUN_TS).collect()
    season = next(r["season"] for r in counts if r["dataset"] == "shots" and r["season"] is not None)
    # every document of the season has been withdrawn
    out = storage.reprocess_season(md.limit(0), root, season, RUN_TS).collect()
    assert {r["dataset"]: r["row_count"] for r in out} == {"matches": 0, "shots": 0, "stats": 0}
    assert spark.read.parquet(f"{root}/shots").where(F.col("season") == season).count() == 0


def test_season_datasets_without_any_document(spark):
    md = tables.match_documents(spark, data_dir("sf0.001")).limit(0)
    assert storage.write_partitioned_parquet(md, fresh("nothing"), RUN_TS).count() == 0
