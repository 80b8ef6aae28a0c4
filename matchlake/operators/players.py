"""What players bring to a match: line-up strength beforehand, and the score while they were on the pitch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.values import to_int, to_long
from matchlake.operators.collections import both_sides
from matchlake.operators.documents import current_parsed
from matchlake.operators.staging import MATCH_PARTS, kickoff, match_columns, season, squad_rows

#: A match is over after this minute; later minutes count as this one.
FULL_TIME = 90


def lineup_strength_from(docs: DataFrame) -> DataFrame:
    squads = (docs.select("match_id", kickoff(F.col("doc")).alias("kickoff"), F.inline(squad_rows(F.col("doc"))))
              .where("kickoff is not null and player_id is not null"))
    # one row per player and match, in which all entries of the player see the same earlier matches
    played = (squads.repartition("player_id").groupBy("player_id", "match_id", "kickoff")
              .agg(F.sum("rating").alias("rated"), F.count("rating").alias("ratings"),
                   F.collect_set(F.struct("side", "role", "team_id")).alias("entries")))
    earlier = Window.partitionBy("player_id").orderBy("kickoff", "match_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.try_divide(F.sum("rated").over(earlier), F.sum("ratings").over(earlier))
    entries = played.withColumn("prior", prior).select("match_id", "kickoff", "player_id", "prior", F.inline("entries"))
    # a player listed twice on one side counts once in each role
    once = entries.groupBy("match_id", "kickoff", "side", "role", "player_id").agg(F.min("prior").alias("prior"), F.min("team_id").alias("team_id"))
    of = lambda role, value: F.when(F.col("role") == role, value)
    sides = once.groupBy("match_id", "side", "kickoff").agg(
        F.min("team_id").alias("team_id"),
        F.count(of("starter", F.lit(1))).cast("int").alias("starters"), F.count(of("starter", F.col("prior"))).cast("int").alias("rated_starters"),
        F.avg(of("starter", F.col("prior"))).alias("lineup_rating"),
        F.count(of("unavailable", F.lit(1))).cast("int").alias("absent"), F.avg(of("unavailable", F.col("prior"))).alias("absent_rating"))
    return sides.where("starters > 0").select("match_id", "side", "team_id", "kickoff", "starters", "rated_starters", "lineup_rating",
                                              "absent", "absent_rating")


def lineup_strength(match_documents: DataFrame) -> DataFrame:
    """Mean earlier rating of each side's starters and of its absent players.

    A player's rating is the mean over all strictly earlier matches, for any
    team, so a match's own ratings never count. Matches without a kickoff are left out.
    """
    return lineup_strength_from(current_parsed(match_documents, "general.matchTimeUTCDate", "content.lineup"))


def _stints(squad: Column, cards: Column) -> Column:
    """When each player was on the pitch, as structs of ``player_id``, ``side``, ``start`` and ``end``."""
    full = F.lit(FULL_TIME)

    def stint(p: Column) -> Column:
        sent_off = F.array_min(F.transform(F.filter(cards, lambda c: c["player_id"] == p["player_id"]), lambda c: c["minute"]))
        start = F.when(p["role"] == "starter", 0).otherwise(F.least(p["sub_in_time"], full))
        # least() passes over nulls: without a change or a card, the end is full time
        return F.struct(p["player_id"].alias("player_id"), p["side"].alias("side"), start.alias("start"),
                        F.least(full, F.when(p["role"] == "starter", p["sub_out_time"]), sent_off).alias("end"))

    played = F.filter(squad, lambda p: p["player_id"].isNotNull() & (
        (p["role"] == "starter") | ((p["role"] == "sub") & p["sub_in_time"].isNotNull())))
    return F.array_distinct(F.transform(played, stint))


def player_on_pitch_record_from(docs: DataFrame) -> DataFrame:
    doc = F.col("doc")
    events = doc["header"]["events"]
    listed = lambda home, away: F.transform(both_sides(events, home, away), lambda e: F.struct(
        e["side"].alias("side"), to_long(e["event"]["playerId"]).alias("player_id"),
        F.least(to_int(e["event"]["time"]), F.lit(FULL_TIME)).alias("minute")))
    finished = (docs.where(match_columns(doc, F.lit(None).cast("timestamp"))["match_status"] == "finished")
                .select("match_id", season(doc).alias("season"), squad_rows(doc).alias("squad"),
                        listed("homeTeamGoals", "awayTeamGoals").alias("goals"), listed("homeTeamRedCards", "awayTeamRedCards").alias("cards")))
    none = F.array().cast("array<struct<side:string,player_id:bigint,minute:int>>")
    # goals meet stints inside their document, so nothing is joined
    stints = finished.select("match_id", "season", F.coalesce("goals", none).alias("goals"),
                             F.inline(_stints(F.col("squad"), F.coalesce("cards", none))))
    during = lambda own: F.size(F.filter("goals", lambda g: (g["minute"] > F.col("start")) & (g["minute"] <= F.col("end"))
                                         & (g["side"].eqNullSafe(F.col("side")) == F.lit(own)))).cast("long")
    totals = (stints.select("match_id", "season", "player_id", F.greatest(F.col("end") - F.col("start"), F.lit(0)).cast("long").alias("length"),
                            during(True).alias("scored"), during(False).alias("conceded"))
              .groupBy("player_id", "season").agg(F.count_distinct("match_id").alias("matches"), F.sum("length").alias("minutes"),
                                                  F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against")))
    return totals.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))


def player_on_pitch_record(match_documents: DataFrame) -> DataFrame:
    """Per player and season: minutes played, and goals for and against while the player was on the pitch."""
    return player_on_pitch_record_from(current_parsed(
        match_documents, *MATCH_PARTS, "header.events"))
