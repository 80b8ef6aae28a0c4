"""Data tests, rule checks, schema drift and landing audits.

Rule checks that look inside one match (goal counts against the score,
ratings in range) are evaluated on the match's own document in one pass;
only the league rule needs a join. Failing rows are returned so a plan can
write them to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.json import team_folder
from matchlake.operators.collections import _event_count
from matchlake.operators.documents import current_parsed, eligible_documents, parse_match_document
from matchlake.operators.staging import (
    MATCH_PARTS, dim_leagues_from, kickoff, match_columns, squad_rows,
)

TESTED_TABLES = ("fact_matches", "mart_match_details")


def test_failures(table: DataFrame, test: str, column: str = "match_id") -> DataFrame:
    """The failing rows of one declared test: null keys, or keys seen more than once."""
    if test == "not_null_match_id":
        return table.where(F.col(column).isNull())
    if test == "unique_match_id":
        return (table.where(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))
    raise ValueError(f"unknown test {test!r}")


def warehouse_tests_from(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, test): failing count and whether it passed."""
    results = None
    for name in TESTED_TABLES:
        keys = tables[name].select("match_id")
        for test in ("not_null_match_id", "unique_match_id"):
            row = test_failures(keys, test).agg(F.count(F.lit(1)).alias("failing")).select(
                F.lit(name).alias("table_name"), F.lit(test).alias("test"),
                F.col("failing").cast("bigint").alias("failing"))
            results = row if results is None else results.unionByName(row)
    return results.withColumn("passed", F.col("failing") == 0)


def quality_report_from(docs: DataFrame, match_documents: DataFrame, run_ts: Column) -> DataFrame:
    doc = F.col("doc")
    m = match_columns(doc, run_ts)
    events = doc["header"]["events"]
    ratings = F.transform(squad_rows(doc), lambda p: p["rating"])
    checks = docs.select(
        "match_id", *[m[c].alias(c) for c in ("match_time_utc", "match_status", "home_score", "away_score",
                                              "home_team_id", "away_team_id", "league_id")],
        _event_count(events["homeTeamGoals"]).alias("home_goal_rows"),
        _event_count(events["awayTeamGoals"]).alias("away_goal_rows"),
        F.exists(ratings, lambda r: (r < 0) | (r > 10)).alias("bad_rating"))
    finished = F.col("match_status") == "finished"
    scored = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    rules = F.array(
        F.when(F.col("match_time_utc").isNull(),
               F.struct(F.lit("missing_kickoff").alias("rule"), F.lit("kickoff is null").alias("detail"))),
        F.when(finished & ~scored,
               F.struct(F.lit("finished_without_score").alias("rule"),
                        F.lit("finished match lacks a score").alias("detail"))),
        F.when(finished & scored & ((F.col("home_goal_rows") != F.col("home_score"))
                                    | (F.col("away_goal_rows") != F.col("away_score"))),
               F.struct(F.lit("goals_mismatch").alias("rule"),
                        F.format_string("score %d-%d but %d-%d goal events", "home_score", "away_score",
                                        "home_goal_rows", "away_goal_rows").alias("detail"))),
        F.when(F.col("home_team_id") == F.col("away_team_id"),
               F.struct(F.lit("same_teams").alias("rule"), F.lit("home and away team are equal").alias("detail"))),
        F.when(F.col("bad_rating"),
               F.struct(F.lit("rating_out_of_range").alias("rule"),
                        F.lit("a squad rating lies outside [0, 10]").alias("detail"))))
    per_match = checks.select("match_id", F.inline(F.filter(rules, lambda r: r.isNotNull())))
    leagues = dim_leagues_from(docs).select("league_id")
    unknown = (checks.join(leagues, "league_id", "left_anti")
               .select("match_id", F.lit("unknown_league").alias("rule"),
                       F.when(F.col("league_id").isNull(), F.lit("league id is null"))
                       .otherwise(F.lit("league id not in dim_leagues")).alias("detail")))
    stale = (match_documents.agg(F.max("loaded_at").alias("latest"))
             .where(F.col("latest") < run_ts - F.make_dt_interval(days=F.lit(2)))
             .select(F.lit(None).cast("bigint").alias("match_id"), F.lit("stale_feed").alias("rule"),
                     F.concat(F.lit("latest landing at "), F.col("latest").cast("string")).alias("detail")))
    return per_match.unionByName(unknown).unionByName(stale).select("rule", "match_id", "detail")


def quality_report(match_documents: DataFrame, run_ts: Column) -> DataFrame:
    """Failing (rule, match_id) pairs with a free-text detail; stale_feed is table-level."""
    docs = current_parsed(match_documents, *MATCH_PARTS, "header.events")
    return quality_report_from(docs, match_documents, run_ts)


_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _value_types(raw_pair: Column) -> Column:
    """JSON type names of the elements of a raw value pair (``BIGINT``, ``STRING``, ...)."""
    elements = F.try_variant_get(F.try_parse_json(raw_pair), "$", "array<variant>")
    return F.transform(elements, lambda e: F.schema_of_variant(e))


def _count_types(types: Column, predicate) -> Column:
    return F.coalesce(F.size(F.filter(types, predicate)), F.lit(0))


def _is_number_type(t: Column) -> Column:
    return F.exists(F.array(*[F.lit(n) for n in _NUMBER_TYPES]), lambda n: t.startswith(n))


def schema_drift(match_documents: DataFrame, stat_catalog: DataFrame) -> DataFrame:
    """Statistic keys found in documents against the expected catalogue."""
    docs = current_parsed(match_documents, "general.matchTimeUTCDate", "content.stats")
    periods = docs.select("match_id", kickoff(F.col("doc")).alias("kickoff"),
                          F.explode(F.map_values("doc.content.stats.Periods")).alias("period"))
    items = (periods.select("match_id", "kickoff", F.explode("period.stats").alias("category"))
             .select("match_id", "kickoff", F.explode("category.stats").alias("item"))
             .where(~F.col("item.type").eqNullSafe("title") & F.col("item.key").isNotNull()))
    typed = items.select("match_id", "kickoff", F.col("item.key").alias("stat_key"),
                         _value_types(F.col("item.stats")).alias("types"))
    observed = typed.groupBy("stat_key").agg(
        F.count_distinct("match_id").alias("documents"),
        F.sum(_count_types(F.col("types"), _is_number_type)).cast("bigint").alias("number_values"),
        F.sum(_count_types(F.col("types"), lambda t: t == "STRING")).cast("bigint").alias("text_values"),
        F.min("kickoff").alias("first_kickoff"))
    catalog = stat_catalog.select("stat_key", F.col("value_kind").alias("expected_kind"))
    joined = observed.withColumn("_seen", F.lit(True)).join(
        catalog.withColumn("_listed", F.lit(True)), "stat_key", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "stat_key",
        F.when(F.col("_seen").isNotNull() & F.col("_listed").isNotNull(), "present")
        .when(F.col("_seen").isNotNull(), "new").otherwise("missing").alias("status"),
        F.coalesce("documents", zero).alias("documents"),
        F.coalesce("number_values", zero).alias("number_values"),
        F.coalesce("text_values", zero).alias("text_values"),
        "first_kickoff", "expected_kind")


def duplicate_landings(match_documents: DataFrame) -> DataFrame:
    """Matches landed under more than one file: folders, distinct bodies and the kept file."""
    eligible = eligible_documents(match_documents)
    agg = eligible.groupBy("match_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.array_sort(F.collect_set(team_folder(F.col("source_file")))).alias("folders"),
        F.count_distinct(F.sha2("body", 256)).alias("bodies"),
        F.max(F.struct("loaded_at", "source_file"))["source_file"].alias("kept_file"))
    return agg.where(F.col("files") > 1).select("match_id", "files", "folders", "bodies", "kept_file")


def path_id_mismatch(match_documents: DataFrame) -> DataFrame:
    """Parsed files whose path id and document id disagree or are missing."""
    parsed = parse_match_document(match_documents).where(F.col("parse_status") == "ok")
    return parsed.where(F.col("path_match_id").isNull() | F.col("match_id").isNull()
                        | (F.col("path_match_id") != F.col("match_id"))).select(
        "source_file", "loaded_at", "path_match_id", "match_id")


def write_quarantine(report: DataFrame, path: str) -> DataFrame:
    """Store the failing (rule, match_id, detail) rows as the quarantine table and read it back."""
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


def without_quarantined(table: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Rows of ``table`` whose match is not quarantined, for consumers that ask for it."""
    flagged = quarantine.where(F.col("match_id").isNotNull()).select("match_id").distinct()
    return table.join(flagged, "match_id", "left_anti")


def quarantine_triage(bad: DataFrame, current_ids: DataFrame, fixtures: DataFrame) -> DataFrame:
    """One row per bad file and reason, with how often it landed and the ``action`` to take.

    ``none`` if the match of the file's name has a good copy anywhere, ``refetch`` if it is
    listed as a finished fixture, else ``inspect``.
    """
    files = bad.groupBy("source_file", "reason").agg(
        F.first("path_match_id").alias("path_match_id"), F.count("*").alias("landings"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    good = current_ids.select(F.col("match_id").alias("path_match_id"), F.lit(True).alias("good"))
    played = fixtures.where("finished").select(F.col("fixture_id").alias("path_match_id"), F.lit(True).alias("played"))
    action = F.when(F.col("good"), "none").when(F.col("played"), "refetch").otherwise("inspect")
    return (files.join(good, "path_match_id", "left").join(played, "path_match_id", "left")
            .select("source_file", "reason", "path_match_id", "landings", "first_loaded_at", "last_loaded_at", action.alias("action")))
