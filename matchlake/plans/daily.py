"""The scheduled daily run, composed from the other plans.

Order: land the completed matches of every tracked team and season, rebuild
the warehouse from the landed tables (its declared tests run at the end of
the build), recompute the pre-match features from the stored parsed
documents, and refit the outcome model and store its predictions.
Each step writes below one run folder, so a rerun of the day replaces the
same outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import extraction, features, model
from matchlake.operators.collections import fact_shots_from
from matchlake.plans import storage, warehouse
from matchlake.sources import tables


def daily_refresh(spark: SparkSession, root: str, out: str, run_ts: Column,
                  cutoff: str = "2024/2025") -> DataFrame:
    """Run the day's steps; returns (step, table_name, row_count) for what was stored."""
    configs = tables.team_configs(spark, root)
    payloads = tables.fixture_payloads(spark, root)
    docs = tables.match_documents(spark, root)

    landed = storage.landed_documents(configs, payloads, docs)
    storage.land(landed, f"{out}/landing")
    extraction.ingest_summary(configs, payloads, docs).write.mode("overwrite").parquet(f"{out}/ingest_summary")

    built = warehouse.build_warehouse(docs, f"{out}/warehouse", run_ts)

    parsed = spark.read.parquet(f"{out}/warehouse/_current_documents")
    results = features.team_match_results_from(parsed)
    feats = features.match_features_from(results, fact_shots_from(parsed))
    feats.write.mode("overwrite").parquet(f"{out}/match_features")
    stored_features = spark.read.parquet(f"{out}/match_features")
    predictions = model.predict_outcome_from(stored_features, cutoff, model_path=f"{out}/outcome_model")
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")

    def count(step: str, name: str, path: str) -> DataFrame:
        return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(step).alias("step"), F.lit(name).alias("table_name"), "row_count")

    summary = count("land", "ingest_summary", f"{out}/ingest_summary")
    summary = summary.unionByName(built.select(F.lit("warehouse").alias("step"), "table_name", "row_count"))
    summary = summary.unionByName(count("test", "warehouse_tests", f"{out}/warehouse/warehouse_tests"))
    summary = summary.unionByName(count("features", "match_features", f"{out}/match_features"))
    return summary.unionByName(count("predict", "predictions", f"{out}/predictions"))
