"""Streaming ingest of landed documents and fixture list fetches.

Source offsets (and, where a stream aggregates, its state store) live under a
checkpoint folder, so a stopped query restarts where it left off without
losing or repeating rows. Updated keys go to a
``foreachBatch`` sink that writes one folder per micro-batch id, overwriting
it when the batch is replayed, which makes the sink idempotent. The final
tables are folds over those update folders (the newest update per key wins),
computed in batch.

State, where kept, holds one small row per key (a fixture, or a match version
as a hash and its first landing), never a document body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.operators.documents import current_documents, parse_documents, with_match_id
from matchlake.operators.extraction import LEAGUE_FIXTURE_COLUMNS, fixture_rows
from matchlake.operators.features import RESULT_PARTS, league_table_from, team_match_results_from
from matchlake.sources.tables import FIXTURE_PAYLOADS, MATCH_DOCUMENTS


def read_table_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over what matches ``file_glob`` in ``folder``: Parquet files, or tables stored as folders of them."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # the braces make any name a pattern: of a plain path, Spark expects a folder
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def _run(updates: DataFrame, sink: str, checkpoint: str, transform=None,
         quarantine: str | None = None, rejected=None) -> None:
    """Run a stream to the end of its input, writing each batch's updates to its own folder."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    query = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if quarantine is not None and rejected is not None:
        def write_rejected(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        rq = (rejected.writeStream.foreachBatch(write_rejected)
              .option("checkpointLocation", checkpoint + "_quarantine").trigger(availableNow=True).start())
        rq.awaitTermination()


def _latest_updates(spark: SparkSession, sink: str, key: list[str], order: str) -> DataFrame:
    updates = spark.read.parquet(sink)
    latest = updates.groupBy(*key).agg(F.max(order).alias("_latest"))
    return latest.select(*key, "_latest.*")


# ------------------------------------------------------- stream_match_ingest

def match_versions_stream(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(updates, rejected): the first landing of every distinct (match, body hash), and bad rows.

    State holds one small row per distinct version (hash, first time, path), never the body.
    """
    keyed = with_match_id(documents)
    rejected = keyed.where(F.col("match_id").isNull()).drop("match_id")
    versions = (keyed.where(F.col("match_id").isNotNull())
                .groupBy("match_id", F.sha2("body", 256).alias("body_hash"))
                .agg(F.min(F.struct("loaded_at", "source_file")).alias("_first")))
    return versions, rejected


def versions_table(first_landings: DataFrame, documents: DataFrame) -> DataFrame:
    """Number the distinct bodies of each match by first landing and flag the latest.

    The latest is the version first landed last; when two versions of a match
    first landed at the same time, the greater body text wins, so only for
    those matches are bodies looked up in ``documents`` (by match and hash).
    """
    from pyspark.sql import Window
    rows = first_landings.select("match_id", "body_hash", F.col("_first.loaded_at").alias("first_loaded_at"),
                                 F.col("_first.source_file").alias("source_file"))
    by_match = Window.partitionBy("match_id")
    rows = rows.select("*", F.max("first_loaded_at").over(by_match).alias("_last"))
    rows = rows.select("*", F.count_if(F.col("first_loaded_at") == F.col("_last")).over(by_match).alias("_n_last"))
    tied = rows.where((F.col("_n_last") > 1) & (F.col("first_loaded_at") == F.col("_last")))
    winners = None
    if not tied.isEmpty():
        keys = tied.select("match_id", "body_hash").distinct()
        bodies = (with_match_id(documents).where(F.col("match_id").isNotNull())
                  .select("match_id", F.sha2("body", 256).alias("body_hash"), "body")
                  .join(keys, ["match_id", "body_hash"], "left_semi"))
        winners = bodies.groupBy("match_id").agg(F.max_by("body_hash", "body").alias("_winner"))
    if winners is None:
        winners = rows.sparkSession.createDataFrame([], "match_id bigint, _winner string")
    version = F.rank().over(by_match.orderBy("first_loaded_at")).cast("int")
    flagged = rows.join(winners, "match_id", "left")
    is_latest = (F.col("first_loaded_at") == F.col("_last")) & (
        (F.col("_n_last") == 1) | F.col("body_hash").eqNullSafe(F.col("_winner")))
    return flagged.select("match_id", "first_loaded_at", "source_file", version.alias("version"),
                          is_latest.alias("is_latest"))


def stream_match_ingest(spark: SparkSession, folder: str, file_glob: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest documents as a stream; keep every distinct version of each match."""
    source = read_table_stream(spark, folder, file_glob, MATCH_DOCUMENTS, max_files_per_trigger)
    updates, rejected = match_versions_stream(source)
    _run(updates, f"{work_dir}/versions_updates", f"{work_dir}/checkpoint_versions",
         quarantine=f"{work_dir}/quarantine", rejected=rejected)
    first = spark.read.parquet(f"{work_dir}/versions_updates").groupBy("match_id", "body_hash").agg(
        F.min("_first").alias("_first"))
    landed = spark.read.schema(MATCH_DOCUMENTS).parquet(f"{folder.rstrip('/')}/{file_glob}")
    versions_table(first, landed).write.mode("overwrite").parquet(f"{work_dir}/versions")
    return spark.read.parquet(f"{work_dir}/versions")


# ------------------------------------------------------- stream_league_table

def _results_of_batch(batch: DataFrame) -> DataFrame:
    """Team result rows of the newest landing per match within one micro-batch, tagged with its version."""
    docs = current_documents(batch, with_counts=False).select(
        "match_id", F.col("loaded_at").alias("version_loaded_at"), F.col("source_file").alias("version_file"),
        "body")
    parsed = parse_documents(docs, *RESULT_PARTS)
    results = team_match_results_from(parsed)
    version = docs.select("match_id", F.struct("version_loaded_at", "version_file", "body").alias("_version"))
    tagged = version.join(results, "match_id", "left")
    return tagged.select("match_id", F.struct(F.col("_version.version_loaded_at"),
                                              F.col("_version.version_file"),
                                              F.sha2(F.col("_version.body"), 256).alias("hash")).alias("_version"),
                         F.col("_version.body").alias("_body"),
                         *[c for c in results.columns if c != "match_id"])


def current_results(spark: SparkSession, updates_path: str) -> DataFrame:
    """Team result rows of each match's newest version among all stored updates."""
    updates = spark.read.parquet(updates_path)
    newest = updates.groupBy("match_id").agg(
        F.max(F.struct(F.col("_version.version_loaded_at"), F.col("_version.version_file"),
                       F.col("_body"))).alias("_newest"))
    chosen = updates.join(newest, "match_id").where(
        (F.col("_version.version_loaded_at") == F.col("_newest.version_loaded_at"))
        & (F.col("_version.version_file") == F.col("_newest.version_file"))
        & (F.col("_body") == F.col("_newest._body")))
    return chosen.where(F.col("team_id").isNotNull()).dropDuplicates(["match_id", "is_home"]).drop(
        "_version", "_body", "_newest")


def stream_league_table(spark: SparkSession, folder: str, file_glob: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """League standings kept current as documents (and corrections) arrive.

    After each micro-batch the stored table ``<work_dir>/league_table`` is
    replaced with the standings over the newest version of every match seen.
    """
    source = read_table_stream(spark, folder, file_glob, MATCH_DOCUMENTS, max_files_per_trigger)
    updates_path = f"{work_dir}/match_updates"
    table_path = f"{work_dir}/league_table"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _results_of_batch(batch).write.mode("overwrite").parquet(f"{updates_path}/batch={batch_id}")
        # Standings are one row per team and season, small next to the per-match results they
        # fold; replacing them whole keeps withdrawn results from lingering.
        league_table_from(current_results(spark, updates_path)).write.mode("overwrite").parquet(table_path)

    # No stream state: each micro-batch keeps its own newest landing per match, and the newest
    # version per match is resolved when the stored results are read.
    query = (source.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{work_dir}/checkpoint_matches")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return league_table_from(current_results(spark, updates_path))


# ----------------------------------------------------- stream_fixture_status

def fixture_status_stream(payloads: DataFrame) -> DataFrame:
    rows = fixture_rows(payloads)
    ordered = F.struct("fetched_at", "league_id", "season", *LEAGUE_FIXTURE_COLUMNS[4:])
    return rows.groupBy("fixture_id").agg(F.max(ordered).alias("_row"))


def stream_fixture_status(spark: SparkSession, folder: str, file_glob: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each fixture's latest listed status as fixture list fetches arrive."""
    source = read_table_stream(spark, folder, file_glob, FIXTURE_PAYLOADS, max_files_per_trigger)
    updates_path = f"{work_dir}/fixture_updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_path}/batch={batch_id}")
        listed = spark.read.parquet(updates_path).where(F.col("_row.finished"))
        before = listed.where(F.col("batch") < batch_id).select("fixture_id")
        (listed.where(F.col("batch") == batch_id).select("fixture_id").join(before, "fixture_id", "left_anti")
         .write.mode("overwrite").parquet(f"{work_dir}/newly_finished/batch={batch_id}"))

    query = (fixture_status_stream(source).writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{work_dir}/checkpoint_fixtures")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _latest_fixtures(spark, work_dir).select("fixture_id", "fetched_at", "finished", "cancelled", "score_str")


def _latest_fixtures(spark: SparkSession, work_dir: str) -> DataFrame:
    updates = spark.read.parquet(f"{work_dir}/fixture_updates")
    return updates.groupBy("fixture_id").agg(F.max("_row").alias("_row")).select("fixture_id", "_row.*")


def newly_finished_fixtures(spark: SparkSession, work_dir: str, since_batch: int = 0) -> DataFrame:
    """The latest row of each fixture that micro-batches from ``since_batch`` on were the first to list as finished.

    ``extraction.late_reprocess_window_from`` takes them and tells which documents to fetch.
    """
    finished = spark.read.parquet(f"{work_dir}/newly_finished").where(F.col("batch") >= since_batch)
    return _latest_fixtures(spark, work_dir).join(finished.select("fixture_id").distinct(), "fixture_id", "left_semi")
