"""Stored datasets: season-partitioned Parquet, landing areas and upserts.

Writes use dynamic partition overwrite, so a rewrite replaces exactly the
partitions present in its input (the seasons of a batch, the team folders of
a landing run) and leaves the others byte-for-byte untouched. Parsed current
documents are written once and every dataset is a projection of that Parquet
copy, where nested column pruning reads only the leaves a dataset needs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import labels
from matchlake.operators.collections import fact_shots_from
from matchlake.operators.documents import current_documents, current_parsed, eligible_documents, parse_documents
from matchlake.operators.extraction import completed_matches_from, league_fixtures, team_fixtures_from, \
    team_season_worklist
from matchlake.operators.staging import fact_matches_from, fact_stats_from, match_columns, season

DATASETS = ("matches", "shots", "stats")
DATASET_PARTS = ("general", "header.teams", "header.status", "content.lineup", "content.stats",
                 "content.shotmap")


def season_datasets(docs: DataFrame, run_ts=None) -> dict[str, DataFrame]:
    """The matches, shots and stats rows of parsed documents, each with its season."""
    seasons = docs.select("match_id", season(F.col("doc")).alias("season"))
    with_season = docs.withColumn("season", season(F.col("doc")))
    return {
        "matches": fact_matches_from(with_season, run_ts).join(seasons, "match_id"),
        "shots": fact_shots_from(with_season).join(seasons, "match_id"),
        "stats": fact_stats_from(with_season, "All", run_ts).join(seasons, "match_id"),
    }


def write_season_partitioned(datasets: dict[str, DataFrame], root: str) -> None:
    """Write each dataset under ``root/<name>`` partitioned by season, replacing only its seasons.

    Rebalancing keeps a season's rows together but splits a large one over several tasks.
    """
    for name, df in datasets.items():
        (df.hint("rebalance", F.col("season")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(f"{root}/{name}"))


def season_counts(datasets: dict[str, DataFrame], root: str) -> DataFrame:
    """Rows per (dataset, season) as stored; a dataset without rows has none."""
    out = None
    for name, df in datasets.items():
        stored = df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}")
        counts = (stored.groupBy("season").agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(name).alias("dataset"), "season", "row_count"))
        out = counts if out is None else out.unionByName(counts)
    return out


def write_partitioned_parquet(match_documents: DataFrame, root: str, run_ts=None) -> DataFrame:
    """Store matches, shots and stats by season under ``root``; return stored row counts."""
    docs = current_parsed(match_documents, *DATASET_PARTS)
    datasets = season_datasets(docs, run_ts)
    write_season_partitioned(datasets, root)
    return season_counts(datasets, root)


def reprocess_season(match_documents: DataFrame, root: str, season_name: str, run_ts=None) -> DataFrame:
    """Recompute one season's stored partitions from its current documents.

    Each partition is replaced even when no row is left for it, so withdrawn rows disappear.
    """
    docs = current_parsed(match_documents, *DATASET_PARTS).where(season(F.col("doc")) == season_name)
    spark, out = match_documents.sparkSession, None
    for name, df in season_datasets(docs, run_ts).items():
        # the folder name is escaped as Spark escapes partition values
        folder = f"{root}/{name}/season={quote(season_name, safe=' -_.')}"
        rows = df.drop("season")
        rows.write.mode("overwrite").parquet(folder)
        count = (spark.read.schema(rows.schema).parquet(folder).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("dataset"), "row_count"))
        out = count if out is None else out.unionByName(count)
    return out


# ------------------------------------------------------------------- landing

def landed_documents(team_configs: DataFrame, fixture_payloads: DataFrame,
                     match_documents: DataFrame) -> DataFrame:
    """One row per completed match of each task with a current document, with its body and key."""
    worklist = team_season_worklist(team_configs)
    completed = completed_matches_from(team_fixtures_from(worklist, league_fixtures(fixture_payloads)))
    current = current_documents(match_documents, with_counts=False)
    tasks = worklist.select("team_id", "season", F.col("team_name").alias("folder"), "season_folder")
    joined = (completed.join(tasks, ["team_id", "season"])
              .join(current.select("match_id", F.col("source_file").alias("loaded_from"), "body"), "match_id"))
    return joined.select(
        "team_id", "season", "match_id",
        labels.landing_key(F.col("folder"), F.col("season"), F.col("match_id")).alias("landing_key"),
        "loaded_from", "folder", "season_folder", "body")


def land(landed: DataFrame, landing_root: str) -> None:
    """Write each body as single-line JSON to the file that its landing key names below ``landing_root``.

    The tasks write the files themselves, as Spark's writers choose their own file names. A key's
    file is replaced as a whole, so a repeated task or run leaves one file per key.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(landing_root)
        folders: set[str] = set()
        for batch in batches:
            for key, body in zip(*(column.to_pylist() for column in batch.columns)):
                path = f"{root}/{key}"
                folder = os.path.dirname(path)
                if folder not in folders:
                    store.create_dir(folder, recursive=True)
                    folders.add(folder)
                with store.open_output_stream(path, compression=None) as file:
                    file.write(body.encode())
            yield batch.select(["landing_key"])

    one_line = F.regexp_replace("body", r"[\r\n]+", " ")  # JSON has line breaks between values only
    (landed.select("landing_key", one_line.alias("body")).mapInArrow(write, "landing_key string")
     .write.format("noop").mode("overwrite").save())


# ------------------------------------------------------------------- upserts

MATCH_STATE_COLUMNS = ["match_id", "source_file", "loaded_at", "match_time_utc", "home_score",
                       "away_score", "match_status"]
_STORED_STATE = ("match_id long, source_file string, loaded_at timestamp, match_time_utc timestamp, home_score int, "
                 "away_score int, match_status string, batch date")


def upsert_into(path: str, landed: DataFrame) -> None:
    """Merge daily batches of landings into the stored match table.

    A batch is all landings of one UTC date. Its newest row of each match is stored in a
    partition of its own, so a batch costs what it brings, whatever the table holds, and no
    file of another batch is touched. Applying a batch again, after a stopped run too,
    replaces its partition by the same rows.
    """
    newest = F.max(F.struct("loaded_at", "source_file", "body")).alias("kept")
    kept = eligible_documents(landed).groupBy("match_id", F.to_date("loaded_at").alias("batch")).agg(newest)
    parsed = parse_documents(kept.select("match_id", "batch", "kept.*"), "general.matchTimeUTCDate", "header.teams", "header.status")
    columns = match_columns(F.col("doc"), F.lit(None).cast("timestamp"))
    state = [columns[name].alias(name) for name in MATCH_STATE_COLUMNS[3:]]
    (parsed.select(*MATCH_STATE_COLUMNS[:3], *state, "batch").repartition("batch", F.pmod("match_id", F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def stored_matches(spark: SparkSession, path: str) -> DataFrame:
    """The stored match table: of each match, the row landed last, in whatever order batches were applied."""
    rows = spark.read.schema(_STORED_STATE).parquet(path)
    newest = F.max(F.struct("loaded_at", *[name for name in MATCH_STATE_COLUMNS if name not in ("match_id", "loaded_at")]))
    return rows.groupBy("match_id").agg(newest.alias("row")).select(
        "match_id", *[F.col(f"row.{name}").alias(name) for name in MATCH_STATE_COLUMNS[1:]])
