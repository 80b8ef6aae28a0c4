"""Reports over players, teams, goals, shots and referees.

Each report reads the parsed current documents once and, where it needs a
match attribute (kickoff, season, league) next to a nested row (a squad
entry, a goal, a shot), takes it from the same document in the same pass, so
no report joins a staging table back to the matches. Groupings are plain
``groupBy`` aggregates with map-side combine.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions import labels
from matchlake.functions.values import number_or_object_int, text_or_object_field, to_double, to_int, to_long
from matchlake.operators.collections import (
    _event_count, fact_goals_from, fact_shots_from, match_context_from,
)
from matchlake.operators.documents import current_parsed
from matchlake.operators.marts import mart_team_statistics
from matchlake.operators.staging import (
    MATCH_PARTS, kickoff, match_columns, run_timestamp, season, squad_rows, team_rows,
)

#: Roles of a squad entry, the most telling first.
ROLES = ["starter", "sub", "unavailable"]


@F.pandas_udf(T.StringType())
def nfc_trimmed(names: pd.Series) -> pd.Series:
    """Unicode NFC form with surrounding white space removed (case kept)."""
    return names.str.normalize("NFC").str.strip()


def _squads_with_match(match_documents: DataFrame) -> DataFrame:
    docs = current_parsed(match_documents, "general", "content.lineup")
    doc = F.col("doc")
    return docs.select("match_id", kickoff(doc).alias("kickoff"), season(doc).alias("season"),
                       to_int(doc["general"]["leagueId"]).alias("league_id"),
                       F.inline(squad_rows(doc)))


def player_directory(match_documents: DataFrame) -> DataFrame:
    """One row per player id: canonical name, first and last match, entries, teams, spellings."""
    rows = _squads_with_match(match_documents).where(F.col("player_id").isNotNull())
    # one row per team and spelling first: distinct counts copy each row they get several times
    spelled = rows.groupBy("player_id", "team_id", "player_name").agg(
        F.max(F.struct("kickoff", "match_id")).alias("latest"), F.min("kickoff").alias("first_seen"),
        F.max("kickoff").alias("last_seen"), F.count(F.lit(1)).alias("entries"))
    return spelled.withColumn("normal_name", nfc_trimmed(F.col("player_name"))).groupBy("player_id").agg(
        F.max(F.struct("latest", "normal_name"))["normal_name"].alias("player_name"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("entries").alias("entries"), F.count_distinct("team_id").alias("teams"),
        F.count_distinct("player_name").alias("name_variants"),
        F.count_distinct("normal_name").alias("normal_names"))


def team_directory(match_documents: DataFrame) -> DataFrame:
    """One row per team id: latest name and country, home stadium, first and last match."""
    docs = current_parsed(match_documents, "general", "content.matchFacts.infoBox", "seo")
    rows = (docs.select("match_id", kickoff(F.col("doc")).alias("kickoff"),
                        F.inline(team_rows(F.col("doc"))))
            .where(F.col("team_id").isNotNull()))
    home_with_stadium = (F.col("team_side") == "home") & F.col("stadium_name").isNotNull()
    return rows.groupBy("team_id").agg(
        F.max(F.struct("kickoff", "match_id", "team_name", "country_code")).alias("_latest"),
        F.max(F.when(home_with_stadium, F.struct("kickoff", "match_id", "stadium_name")))
        ["stadium_name"].alias("home_stadium"),
        F.min("kickoff").alias("first_seen"), F.max("kickoff").alias("last_seen"),
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("team_side") == "home").alias("home_matches"),
    ).select("team_id", F.col("_latest.team_name").alias("team_name"),
             F.col("_latest.country_code").alias("country_code"), "home_stadium",
             "first_seen", "last_seen", "matches", "home_matches")


def substitution_timing(match_documents: DataFrame) -> DataFrame:
    """Per team: substitutes used and the minutes they came on."""
    subs = _squads_with_match(match_documents).where(
        (F.col("role") == "sub") & F.col("team_id").isNotNull() & F.col("sub_in_time").isNotNull())
    return subs.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("subs_used"), F.avg("sub_in_time").alias("avg_minute"),
        F.min("sub_in_time").alias("earliest_minute"), F.max("sub_in_time").alias("latest_minute"),
        F.count_distinct("match_id").alias("matches"))


def player_unavailability_report(match_documents: DataFrame) -> DataFrame:
    """Per player and reason: how often listed unavailable, first and last time, latest return."""
    rows = _squads_with_match(match_documents).where(
        (F.col("role") == "unavailable") & F.col("player_id").isNotNull())
    return rows.groupBy("player_id", "unavailability_type").agg(
        F.count(F.lit(1)).alias("entries"), F.min("kickoff").alias("first_seen"),
        F.max("kickoff").alias("last_seen"),
        F.max(F.struct("kickoff", "match_id", "expected_return"))["expected_return"]
        .alias("latest_expected_return"))


def _goals_with_match(match_documents: DataFrame) -> DataFrame:
    docs = current_parsed(match_documents, "general", "header.events")
    doc = F.col("doc")
    keyed = docs.select("match_id", "doc", to_int(doc["general"]["leagueId"]).alias("league_id"),
                        season(doc).alias("season"))
    return fact_goals_from(keyed, ("league_id", "season"))


def player_season_stats(match_documents: DataFrame) -> DataFrame:
    """Per player and season: appearances, starts, sub appearances, absences, rating, goals, assists."""
    squads = _squads_with_match(match_documents).where(F.col("player_id").isNotNull())
    played = F.col("role").isin("starter", "sub")
    squad_part = squads.select(
        "player_id", "season",
        (F.col("role") == "starter").cast("long").alias("starts"),
        ((F.col("role") == "sub") & F.col("sub_in_time").isNotNull()).cast("long").alias("sub_appearances"),
        (F.col("role") == "unavailable").cast("long").alias("unavailable"),
        F.when(played, F.col("rating")).alias("_rating_sum"),
        F.when(played & F.col("rating").isNotNull(), 1).otherwise(0).cast("long").alias("_rating_n"),
        F.lit(0).cast("long").alias("goals"), F.lit(0).cast("long").alias("assists"))
    goals = _goals_with_match(match_documents)
    zero = F.lit(0).cast("long")
    scorer_part = goals.where(F.col("player_id").isNotNull() & ~F.col("is_own_goal")).select(
        "player_id", "season", zero.alias("starts"), zero.alias("sub_appearances"),
        zero.alias("unavailable"), F.lit(None).cast("double").alias("_rating_sum"),
        zero.alias("_rating_n"), F.lit(1).cast("long").alias("goals"), zero.alias("assists"))
    assist_part = goals.where(F.col("assist_player_id").isNotNull()).select(
        F.col("assist_player_id").alias("player_id"), "season", zero.alias("starts"),
        zero.alias("sub_appearances"), zero.alias("unavailable"),
        F.lit(None).cast("double").alias("_rating_sum"), zero.alias("_rating_n"),
        zero.alias("goals"), F.lit(1).cast("long").alias("assists"))
    agg = squad_part.unionByName(scorer_part).unionByName(assist_part).groupBy("player_id", "season").agg(
        F.sum("starts").alias("starts"), F.sum("sub_appearances").alias("sub_appearances"),
        F.sum("unavailable").alias("unavailable"), F.sum("_rating_sum").alias("_rating_sum"),
        F.sum("_rating_n").alias("_rating_n"), F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"))
    return agg.select(
        "player_id", "season", (F.col("starts") + F.col("sub_appearances")).alias("appearances"),
        "starts", "sub_appearances", "unavailable",
        F.when(F.col("_rating_n") > 0, F.col("_rating_sum") / F.col("_rating_n")).alias("avg_rating"),
        "goals", "assists")


def top_scorers(match_documents: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` goal scorers per league and season; ties at the cut are kept."""
    goals = _goals_with_match(match_documents).where(
        ~F.col("is_own_goal") & F.col("player_id").isNotNull())
    counts = goals.groupBy("league_id", "season", "player_id").agg(F.count(F.lit(1)).alias("goals"))
    w = Window.partitionBy("league_id", "season").orderBy(F.col("goals").desc())
    ranked = counts.withColumn("scorer_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("scorer_rank") <= k)


def goal_timing_distribution(match_documents: DataFrame) -> DataFrame:
    """Goals per fifteen-minute interval per league and season, with their share."""
    goals = _goals_with_match(match_documents).where(F.col("minute").isNotNull())
    bucket = F.least(F.greatest(F.ceil(F.col("minute") / 15), F.lit(1)), F.lit(6)).cast("int")
    counts = goals.groupBy("league_id", "season", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("goals"))
    total = F.sum("goals").over(Window.partitionBy("league_id", "season"))
    return counts.withColumn("share", F.col("goals") / total)


def comeback_matches(match_documents: DataFrame) -> DataFrame:
    """Finished matches won by a side that trailed at some point, with its largest deficit."""
    docs = current_parsed(match_documents, *MATCH_PARTS, "header.events")
    m = match_columns(F.col("doc"), run_timestamp(None))
    decided = docs.select("match_id", "doc", m["home_score"].alias("home_score"),
                          m["away_score"].alias("away_score"), m["match_status"].alias("match_status")).where(
        (F.col("match_status") == "finished") & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull() & (F.col("home_score") != F.col("away_score")))
    scored = fact_goals_from(decided, ("home_score", "away_score")).where(
        F.col("home_score_after").isNotNull() & F.col("away_score_after").isNotNull())
    home_won = F.col("home_score") > F.col("away_score")
    deficit = F.when(home_won, F.col("away_score_after") - F.col("home_score_after")) \
        .otherwise(F.col("home_score_after") - F.col("away_score_after"))
    per_match = scored.groupBy("match_id", "home_score", "away_score").agg(F.max(deficit).alias("max_deficit"))
    return per_match.where(F.col("max_deficit") > 0).select(
        "match_id", F.when(F.col("home_score") > F.col("away_score"), "home").otherwise("away").alias("winner_side"),
        F.col("max_deficit").cast("int").alias("max_deficit"),
        F.abs(F.col("home_score") - F.col("away_score")).cast("int").alias("final_margin"))


def _shots(match_documents: DataFrame) -> DataFrame:
    return fact_shots_from(current_parsed(match_documents, "content.shotmap"))


def player_xg_summary(match_documents: DataFrame) -> DataFrame:
    """Per player: shots, on target, goals, expected goals and goals minus expected goals."""
    shots = _shots(match_documents).where(
        F.col("player_id").isNotNull() & ~F.col("is_own_goal").eqNullSafe(True))
    agg = shots.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(F.col("is_on_target")).alias("on_target"),
        F.count_if(F.col("event_type") == "Goal").alias("goals"),
        F.coalesce(F.sum("expected_goals"), F.lit(0.0)).alias("xg"),
        F.sum("expected_goals_on_target").alias("xgot"))
    return agg.withColumn("goals_minus_xg", F.col("goals") - F.col("xg"))


def shot_zone_summary(match_documents: DataFrame) -> DataFrame:
    """Shots, goals and expected goals per 5 x 5 pitch zone."""
    shots = _shots(match_documents).where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.col("is_own_goal").eqNullSafe(True))
    agg = shots.groupBy(F.floor(F.col("x") / 5).cast("int").alias("x_zone"),
                        F.floor(F.col("y") / 5).cast("int").alias("y_zone")).agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(F.col("event_type") == "Goal").alias("goals"),
        F.coalesce(F.sum("expected_goals"), F.lit(0.0)).alias("xg"))
    return agg.withColumn("conversion", F.col("goals") / F.col("shots"))


def formation_matchups(match_documents: DataFrame) -> DataFrame:
    """Results by pairing of home and away formations."""
    docs = current_parsed(match_documents, *MATCH_PARTS)
    m = match_columns(F.col("doc"), run_timestamp(None))
    rows = docs.select(*[m[c].alias(c) for c in ("home_formation", "away_formation", "home_score",
                                                  "away_score", "match_status")]).where(
        (F.col("match_status") == "finished") & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull() & F.col("home_formation").isNotNull()
        & F.col("away_formation").isNotNull())
    return rows.groupBy("home_formation", "away_formation").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("home_score") > F.col("away_score")).alias("home_wins"),
        F.count_if(F.col("home_score") == F.col("away_score")).alias("draws"),
        F.count_if(F.col("home_score") < F.col("away_score")).alias("away_wins"),
        F.avg(F.col("home_score") + F.col("away_score")).alias("avg_goals"))


def attendance_by_stadium(match_documents: DataFrame) -> DataFrame:
    """Per stadium name (trimmed): matches with an attendance figure, mean and highest."""
    docs = current_parsed(match_documents, "content.matchFacts.infoBox")
    info = F.col("doc.content.matchFacts.infoBox")
    rows = docs.select(
        F.regexp_replace(text_or_object_field(info["Stadium"], "name"), r"^\s+|\s+$", "").alias("stadium_name"),
        number_or_object_int(info["Attendance"], "number").alias("attendance")).where(
        F.col("stadium_name").isNotNull() & F.col("attendance").isNotNull())
    return rows.groupBy("stadium_name").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("attendance").alias("avg_attendance"),
        F.max("attendance").alias("max_attendance"))


def referee_summary(match_documents: DataFrame) -> DataFrame:
    """Per referee: matches, goals per scored match, red cards and home win share."""
    docs = current_parsed(match_documents, *MATCH_PARTS, "content.matchFacts.infoBox", "header.events")
    m = match_columns(F.col("doc"), run_timestamp(None))
    ctx = match_context_from(docs)
    rows = docs.select("match_id", m["home_score"].alias("home_score"), m["away_score"].alias("away_score"),
                       m["match_status"].alias("match_status")).join(ctx, "match_id").where(
        F.col("referee_name").isNotNull())
    scored = (F.col("match_status") == "finished") & F.col("home_score").isNotNull() \
        & F.col("away_score").isNotNull()
    agg = rows.groupBy("referee_name").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(scored).alias("scored_matches"),
        F.avg(F.when(scored, F.col("home_score") + F.col("away_score"))).alias("goals_per_match"),
        F.sum(F.col("home_red_cards") + F.col("away_red_cards")).cast("bigint").alias("red_cards"),
        F.count_if(scored & (F.col("home_score") > F.col("away_score"))).alias("_home_wins"))
    return agg.select("referee_name", "matches", "scored_matches", "goals_per_match", "red_cards",
                      F.when(F.col("scored_matches") > 0,
                             F.col("_home_wins") / F.col("scored_matches")).alias("home_win_share"))


def _yellow_count(events: Column, is_home: bool) -> Column:
    chosen = F.filter(events, lambda e: (e["type"] == "Card") & (e["card"] == "Yellow")
                      & e["isHome"].eqNullSafe(F.lit(is_home)))
    return F.coalesce(F.size(chosen), F.lit(0))


def team_discipline(match_documents: DataFrame) -> DataFrame:
    """Per team and season: yellow and red cards shown and matches played."""
    docs = current_parsed(match_documents, "general", "header.events", "content.matchFacts.events")
    doc = F.col("doc")
    timeline = doc["content"]["matchFacts"]["events"]["events"]
    reds = doc["header"]["events"]
    sides = docs.select("match_id", season(doc).alias("season"), F.inline(F.array(
        F.struct(to_int(doc["general"]["homeTeam"]["id"]).alias("team_id"),
                 _yellow_count(timeline, True).alias("yellow"),
                 _event_count(reds["homeTeamRedCards"]).alias("red")),
        F.struct(to_int(doc["general"]["awayTeam"]["id"]).alias("team_id"),
                 _yellow_count(timeline, False).alias("yellow"),
                 _event_count(reds["awayTeamRedCards"]).alias("red")))))
    return sides.where(F.col("team_id").isNotNull()).groupBy("team_id", "season").agg(
        F.count_distinct("match_id").alias("matches"), F.sum("yellow").cast("bigint").alias("yellow_cards"),
        F.sum("red").cast("bigint").alias("red_cards"))


def approx_stat_percentiles(match_documents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each statistic's numeric values.

    ``percentile_approx`` keeps a bounded quantile sketch per key and merges
    sketches map-side, so a hot statistic never gathers its values in one place.
    The rank error is at most n / accuracy.
    """
    stats = mart_team_statistics(match_documents)
    values = stats.select("stat_key", F.explode(F.array("home_stat_value", "away_stat_value")).alias("v")) \
        .where(F.col("v").isNotNull())
    agg = values.groupBy("stat_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("stat_key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_players(match_documents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players used (starters and subs) per league and season (HyperLogLog++)."""
    rows = _squads_with_match(match_documents).where(
        F.col("player_id").isNotNull() & F.col("role").isin("starter", "sub"))
    return rows.groupBy("league_id", "season").agg(
        F.approx_count_distinct("player_id", rsd).cast("double").alias("distinct_players"))


def league_season_summary(match_documents: DataFrame) -> DataFrame:
    """Per league and season: finished matches, goals per match, and the shares of home wins and draws."""
    docs = current_parsed(match_documents, *MATCH_PARTS)
    m = match_columns(F.col("doc"), run_timestamp(None))
    home, away = F.col("home_score"), F.col("away_score")
    rows = docs.select(season(F.col("doc")).alias("season"), *[m[c].alias(c) for c in ("league_id", "home_score", "away_score", "match_status")])
    rows = rows.where((F.col("match_status") == "finished") & home.isNotNull() & away.isNotNull())
    return rows.groupBy("league_id", "season").agg(
        F.count("*").alias("matches"), F.avg(home + away).alias("goals_per_match"),
        F.avg((home > away).cast("int")).alias("home_win_share"), F.avg((home == away).cast("int")).alias("draw_share"))


def referee_cards(match_documents: DataFrame) -> DataFrame:
    """Per referee: yellow cards of the timeline and red cards of the card maps, in matches finished or under way."""
    docs = current_parsed(match_documents, "header", "content.matchFacts")
    doc = F.col("doc")
    timeline, reds = doc["content"]["matchFacts"]["events"]["events"], doc["header"]["events"]
    rows = docs.where(labels.match_status(doc["header"]["status"]).isin("finished", "started")).select(
        doc["content"]["matchFacts"]["infoBox"]["Referee"]["text"].alias("referee_name"),
        F.coalesce(F.size(F.filter(timeline, lambda e: (e["type"] == "Card") & (e["card"] == "Yellow"))), F.lit(0)).alias("yellow"),
        (_event_count(reds["homeTeamRedCards"]) + _event_count(reds["awayTeamRedCards"])).alias("red"))
    totals = rows.where("referee_name is not null").groupBy("referee_name").agg(
        F.count("*").alias("matches"), F.sum("yellow").alias("yellow_cards"), F.sum("red").alias("red_cards"))
    return totals.select("*", (F.col("yellow_cards") / F.col("matches")).alias("yellow_per_match"),
                         (F.col("red_cards") / F.col("matches")).alias("red_per_match"))


def player_match_xg(match_documents: DataFrame) -> DataFrame:
    """Per player and match: shots and expected goals next to the player's squad entry; own goals don't count.

    Squad entries and shots come out of one pass over the document and are added up together, so
    repeated entries never multiply shots. Of several entries the first by role, rating, team and name counts.
    """
    docs = current_parsed(match_documents, "content.lineup", "content.shotmap")
    shot_fields = "struct<on_target:boolean,goal:boolean,xg:double,xgot:double>"
    entry_fields = "struct<role:int,unrated:boolean,below:double,no_team:boolean,team_id:int,no_name:boolean,player_name:string>"

    def entry(p: Column) -> Column:
        role = F.array_position(F.lit(ROLES), p["role"]).cast("int")
        squad = F.struct(role, p["rating"].isNull(), -p["rating"], p["team_id"].isNull(), p["team_id"], p["player_name"].isNull(), p["player_name"])
        return F.struct(p["player_id"].alias("player_id"), F.lit(None).cast("int").alias("shot_team_id"), squad.cast(entry_fields).alias("entry"),
                        F.lit(None).cast(shot_fields).alias("shot"))

    def attempt(s: Column) -> Column:
        shot = F.struct(s["isOnTarget"], s["eventType"] == "Goal", to_double(s["expectedGoals"]), to_double(s["expectedGoalsOnTarget"]))
        return F.struct(to_long(s["playerId"]).alias("player_id"), to_int(s["teamId"]).alias("shot_team_id"), F.lit(None).cast(entry_fields).alias("entry"),
                        shot.cast(shot_fields).alias("shot"))

    shots = F.filter(F.col("doc")["content"]["shotmap"]["shots"], lambda s: ~F.coalesce(s["isOwnGoal"], F.lit(False)))
    listed = [F.transform(squad_rows(F.col("doc")), entry), F.transform(shots, attempt)]
    rows = docs.select("match_id", F.inline(F.flatten(F.filter(F.array(*listed), lambda a: a.isNotNull())))).where("player_id is not null")
    total = rows.groupBy("match_id", "player_id").agg(
        F.min("entry").alias("entry"), F.min("shot_team_id").alias("shot_team_id"), F.count("shot").alias("shots"),
        F.count_if("shot.on_target").alias("on_target"), F.count_if("shot.goal").alias("goals"),
        F.coalesce(F.sum("shot.xg"), F.lit(0.0)).alias("xg"), F.coalesce(F.sum("shot.xgot"), F.lit(0.0)).alias("xgot"))
    team = F.when(F.col("entry").isNull(), F.col("shot_team_id")).otherwise(F.col("entry.team_id"))
    return total.select("match_id", "player_id", team.alias("team_id"), "entry.player_name",
                        F.get(F.lit(ROLES), F.col("entry.role") - 1).alias("role"), (-F.col("entry.below")).alias("rating"),
                        "shots", "on_target", "goals", "xg", "xgot")
