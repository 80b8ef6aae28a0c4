"""The daily extraction, re-aimed as Spark jobs over the landed inputs.

The team configs fan out into one task per tracked team and season; fixture
list payloads unnest into one current row per fixture; a team's fixtures are
found with an equi-join on ``(team_id, league_id, season)`` after each fixture
is split into its two team sides (an ``OR`` join would be a nested loop);
finished fixtures are the matches to fetch; and the landed documents tell
which of them arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import labels
from matchlake.functions.values import to_long, to_utc_timestamp
from matchlake.operators.documents import eligible_documents
from matchlake.sources.document_schema import FIXTURE_PAYLOAD_SCHEMA


def strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def team_season_worklist(team_configs: DataFrame) -> DataFrame:
    """One task per distinct (team_id, season) listed in any config.

    team_name and league_id come from the config with the smallest path that
    lists the pair; the name is trimmed; season_folder is the season with '/'
    replaced by '_'.
    """
    listed = (team_configs
              .select("config_path", "team_id", "team_name", "league_id",
                      F.explode("seasons").alias("season"))
              .where(F.col("season").isNotNull()))
    chosen = listed.groupBy("team_id", "season").agg(
        F.min(F.struct("config_path", "team_name", "league_id")).alias("_cfg"))
    return chosen.select(
        "team_id", "season", strip_whitespace(F.col("_cfg.team_name")).alias("team_name"),
        F.col("_cfg.league_id").alias("league_id"),
        labels.season_folder(F.col("season")).alias("season_folder"))


def fixture_rows(fixture_payloads: DataFrame) -> DataFrame:
    """Every fixture element of every payload, with its fetch columns."""
    parsed = fixture_payloads.select(
        "league_id", "season", "fetched_at",
        F.explode(F.from_json("payload", FIXTURE_PAYLOAD_SCHEMA)["fixtures"]["allMatches"]).alias("f"))
    f = F.col("f")
    return parsed.select(
        to_long(f["id"]).alias("fixture_id"), "league_id", "season", "fetched_at",
        to_long(f["home"]["id"]).alias("home_team_id"), to_long(f["away"]["id"]).alias("away_team_id"),
        f["home"]["name"].alias("home_team_name"), f["away"]["name"].alias("away_team_name"),
        to_utc_timestamp(f["status"]["utcTime"]).alias("kickoff"),
        F.coalesce(f["status"]["finished"], F.lit(False)).alias("finished"),
        F.coalesce(f["status"]["cancelled"], F.lit(False)).alias("cancelled"),
        f["status"]["scoreStr"].alias("score_str"),
    ).where(F.col("fixture_id").isNotNull())


LEAGUE_FIXTURE_COLUMNS = ["fixture_id", "league_id", "season", "fetched_at", "home_team_id",
                          "away_team_id", "home_team_name", "away_team_name", "kickoff",
                          "finished", "cancelled", "score_str"]


def latest_fixture(rows: DataFrame) -> DataFrame:
    """Per fixture id, the row of the newest fetch (ties: larger league, larger season).

    ``max`` over a struct led by the fetch keys is an aggregate with map-side
    combine: a fixture fetched many times ships one row per map partition.
    """
    ordered = F.struct("fetched_at", "league_id", "season", *[c for c in LEAGUE_FIXTURE_COLUMNS[4:]])
    latest = rows.groupBy("fixture_id").agg(F.max(ordered).alias("_row"))
    return latest.select("fixture_id", *[F.col(f"_row.{c}").alias(c) for c in LEAGUE_FIXTURE_COLUMNS[1:]])


def league_fixtures(fixture_payloads: DataFrame) -> DataFrame:
    """One current row per fixture id; the newest fetch wins."""
    return latest_fixture(fixture_rows(fixture_payloads))


def team_fixtures_from(worklist: DataFrame, fixtures: DataFrame) -> DataFrame:
    sides = fixtures.select(
        "fixture_id", "league_id", "season", "kickoff", "finished",
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.lit("home").alias("side"),
                     F.col("away_team_id").alias("opponent_id")),
            F.struct(F.when(~F.col("away_team_id").eqNullSafe(F.col("home_team_id")),
                            F.col("away_team_id")).alias("team_id"),
                     F.lit("away").alias("side"), F.col("home_team_id").alias("opponent_id")))))
    tasks = worklist.select("team_id", "season", "league_id")
    joined = sides.join(tasks, ["team_id", "league_id", "season"], "inner")
    return joined.select("team_id", "season", "fixture_id", "side", "opponent_id", "kickoff", "finished")


def team_fixtures(team_configs: DataFrame, fixture_payloads: DataFrame) -> DataFrame:
    """Fixtures of every tracked team and season in the task's own league and season."""
    return team_fixtures_from(team_season_worklist(team_configs), league_fixtures(fixture_payloads))


def completed_matches_from(team_fixture_rows: DataFrame) -> DataFrame:
    return (team_fixture_rows.where(F.col("finished"))
            .select("team_id", "season", F.col("fixture_id").alias("match_id"), "kickoff"))


def completed_matches(team_configs: DataFrame, fixture_payloads: DataFrame) -> DataFrame:
    """Finished fixtures of each tracked team and season: the ids the extraction fetches."""
    return completed_matches_from(team_fixtures(team_configs, fixture_payloads))


def current_match_ids(match_documents: DataFrame) -> DataFrame:
    """Distinct match ids that have a current document (no body is shuffled)."""
    return eligible_documents(match_documents).select("match_id").distinct()


def ingest_summary(team_configs: DataFrame, fixture_payloads: DataFrame,
                   match_documents: DataFrame) -> DataFrame:
    """Per tracked team and season: fixtures, completed, landed and missing counts."""
    worklist = team_season_worklist(team_configs)
    fixtures = team_fixtures_from(worklist, league_fixtures(fixture_payloads))
    landed_ids = current_match_ids(match_documents).select(
        F.col("match_id").alias("fixture_id"), F.lit(True).alias("_landed"))
    flagged = fixtures.join(landed_ids, "fixture_id", "left")
    counts = flagged.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.count_if(F.col("finished")).alias("completed"),
        F.count_if(F.col("finished") & F.col("_landed").isNotNull()).alias("landed"))
    out = worklist.select("team_id", "season").join(counts, ["team_id", "season"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "team_id", "season", F.coalesce("fixtures", zero).alias("fixtures"),
        F.coalesce("completed", zero).alias("completed"), F.coalesce("landed", zero).alias("landed"),
        (F.coalesce("completed", zero) - F.coalesce("landed", zero)).alias("missing"))


def late_reprocess_window(team_configs: DataFrame, fixture_payloads: DataFrame,
                          match_documents: DataFrame, run_ts: Column, lookback_days: int = 7) -> DataFrame:
    """Finished fixtures to fetch again: never landed, or kicked off in the look-back window."""
    return late_reprocess_window_from(team_configs, league_fixtures(fixture_payloads), match_documents, run_ts, lookback_days)


def late_reprocess_window_from(team_configs: DataFrame, fixtures: DataFrame, match_documents: DataFrame,
                               run_ts: Column, lookback_days: int = 7) -> DataFrame:
    """The same for given fixtures, such as those that a stream has just seen finish."""
    completed = completed_matches_from(team_fixtures_from(team_season_worklist(team_configs), fixtures))
    landed_ids = current_match_ids(match_documents).withColumn("_landed", F.lit(True))
    flagged = completed.join(landed_ids, "match_id", "left")
    window_start = run_ts - F.make_dt_interval(days=F.lit(lookback_days))
    in_window = (F.col("kickoff") >= window_start) & (F.col("kickoff") <= run_ts)
    reason = (F.when(F.col("_landed").isNull(), "missing")
              .when(in_window, "lookback"))
    return (flagged.select("team_id", "season", "match_id", "kickoff", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def fixture_coverage(fixture_payloads: DataFrame, match_documents: DataFrame) -> DataFrame:
    """Per league and season: fixtures listed, finished, landed and the landed share."""
    fixtures = league_fixtures(fixture_payloads)
    landed_ids = current_match_ids(match_documents).select(
        F.col("match_id").alias("fixture_id"), F.lit(True).alias("_landed"))
    flagged = fixtures.join(landed_ids, "fixture_id", "left")
    counts = flagged.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("fixtures"), F.count_if(F.col("finished")).alias("finished"),
        F.count_if(F.col("finished") & F.col("_landed").isNotNull()).alias("landed"))
    return counts.withColumn("coverage", F.try_divide(F.col("landed").cast("double"), F.col("finished")))
