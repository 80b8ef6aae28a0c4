"""Collections inside a match document, each unnested to its own table.

Every job is a projection plus generators over the parsed current documents:
no shuffle beyond the choice of the current copy, and each parses only the
part of the document it reads. Maps keyed by player name (goals, red cards)
are turned into arrays of rows with higher-order functions, so both sides
come out of one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.values import (
    number_or_object_int, to_double, to_int, to_long, to_utc_timestamp,
)
from matchlake.operators.documents import current_parsed
from matchlake.operators.staging import kickoff


def _non_null_flatten(arrays: Column) -> Column:
    """Flatten an array of arrays, skipping null inner arrays."""
    return F.flatten(F.filter(arrays, lambda a: a.isNotNull()))


def _keyed_events(events_by_name: Column, side: str) -> Column:
    """Map name -> list of events, as an array of (side, key, event) structs."""
    per_name = F.transform(
        F.map_entries(events_by_name),
        lambda e: F.transform(e["value"], lambda ev: F.struct(
            F.lit(side).alias("side"), e["key"].alias("key"), ev.alias("event"))))
    return _non_null_flatten(per_name)


def both_sides(events: Column, home_field: str, away_field: str) -> Column:
    return _non_null_flatten(F.array(_keyed_events(events[home_field], "home"),
                                     _keyed_events(events[away_field], "away")))


# ---------------------------------------------------------------- fact_shots

def fact_shots_from(docs: DataFrame) -> DataFrame:
    shots = docs.select("match_id", F.explode("doc.content.shotmap.shots").alias("s"))
    s = F.col("s")
    return shots.select(
        "match_id", to_long(s["id"]).alias("shot_id"), to_int(s["teamId"]).alias("team_id"),
        to_long(s["playerId"]).alias("player_id"), s["playerName"].alias("player_name"),
        s["eventType"].alias("event_type"), to_int(s["min"]).alias("minute"),
        to_int(s["minAdded"]).alias("minute_added"), to_double(s["x"]).alias("x"),
        to_double(s["y"]).alias("y"), to_double(s["expectedGoals"]).alias("expected_goals"),
        to_double(s["expectedGoalsOnTarget"]).alias("expected_goals_on_target"),
        s["isOnTarget"].alias("is_on_target"), s["isBlocked"].alias("is_blocked"),
        s["isOwnGoal"].alias("is_own_goal"), s["shotType"].alias("shot_type"),
        s["situation"].alias("situation"), s["period"].alias("period"))


def fact_shots(match_documents: DataFrame) -> DataFrame:
    """One row per shot of each match's shot map."""
    return fact_shots_from(current_parsed(match_documents, "content.shotmap"))


# --------------------------------------------------------- fact_player_stats

def fact_player_stats(match_documents: DataFrame) -> DataFrame:
    """One row per player, stat group and statistic of the player statistics map."""
    docs = current_parsed(match_documents, "content.playerStats")
    players = docs.select("match_id", F.explode(F.map_values("doc.content.playerStats")).alias("p"))
    groups = players.select("match_id", "p", F.explode("p.stats").alias("grp"))
    entries = groups.select("match_id", "p", "grp", F.explode("grp.stats").alias("stat_title", "item"))
    return entries.select(
        "match_id", to_long(F.col("p.id")).alias("player_id"), F.col("p.name").alias("player_name"),
        to_int(F.col("p.teamId")).alias("team_id"), F.col("p.isGoalkeeper").alias("is_goalkeeper"),
        F.col("grp.key").alias("group_key"), F.col("grp.title").alias("group_title"),
        "stat_title", F.col("item.key").alias("stat_key"),
        to_double(F.col("item.stat.value")).alias("value"),
        to_double(F.col("item.stat.total")).alias("total"),
        F.col("item.stat.type").alias("value_type"))


# ---------------------------------------------------------------- fact_goals

def fact_goals_from(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Goal rows of parsed documents; ``carry`` names document-level columns to keep on each row."""
    events = F.col("doc.header.events")
    goals = docs.select("match_id", *carry, F.inline(both_sides(events, "homeTeamGoals", "awayTeamGoals")))
    ev = F.col("event")
    return goals.select(
        "match_id", *carry, to_long(ev["eventId"]).alias("event_id"), "side",
        F.col("key").alias("scorer_key"), to_long(ev["playerId"]).alias("player_id"),
        to_int(ev["time"]).alias("minute"),
        F.coalesce(ev["ownGoal"], F.lit(False)).alias("is_own_goal"),
        to_int(F.get(ev["newScore"], 0)).alias("home_score_after"),
        to_int(F.get(ev["newScore"], 1)).alias("away_score_after"),
        to_long(ev["assistPlayerId"]).alias("assist_player_id"))


def fact_goals(match_documents: DataFrame) -> DataFrame:
    """One row per goal from the header's goal maps of both sides."""
    return fact_goals_from(current_parsed(match_documents, "header.events"))


# ------------------------------------------------------------ fact_red_cards

def fact_red_cards_from(docs: DataFrame) -> DataFrame:
    events = F.col("doc.header.events")
    cards = docs.select("match_id", F.inline(both_sides(events, "homeTeamRedCards", "awayTeamRedCards")))
    ev = F.col("event")
    return cards.select(
        "match_id", to_long(ev["eventId"]).alias("event_id"), "side",
        F.col("key").alias("player_key"), to_long(ev["playerId"]).alias("player_id"),
        to_int(ev["time"]).alias("minute"), ev["card"].alias("card"))


def fact_red_cards(match_documents: DataFrame) -> DataFrame:
    """One row per red card from the header's red card maps of both sides."""
    return fact_red_cards_from(current_parsed(match_documents, "header.events"))


# ------------------------------------------------------------ match_timeline

def match_timeline_from(docs: DataFrame) -> DataFrame:
    events = docs.select("match_id", F.posexplode("doc.content.matchFacts.events.events").alias("seq", "e"))
    e = F.col("e")
    return events.select(
        "match_id", F.col("seq").cast("int").alias("seq"), e["type"].alias("event_type"),
        to_int(e["time"]).alias("minute"), to_int(e["overloadTime"]).alias("overload_minute"),
        e["isHome"].alias("is_home"), to_long(e["playerId"]).alias("player_id"), e["card"].alias("card"),
        to_long(F.get(e["swap"], 0)["id"]).alias("swap_in_player_id"),
        to_long(F.get(e["swap"], 1)["id"]).alias("swap_out_player_id"),
        to_int(F.get(e["newScore"], 0)).alias("home_score_after"),
        to_int(F.get(e["newScore"], 1)).alias("away_score_after"))


def match_timeline(match_documents: DataFrame) -> DataFrame:
    """The ordered match timeline, one row per event with its 0-based position."""
    return match_timeline_from(current_parsed(match_documents, "content.matchFacts.events"))


# --------------------------------------------------------- team_form_history

def team_form_history(match_documents: DataFrame) -> DataFrame:
    """Recent results shown for each side before the match (index 0 home, 1 away)."""
    docs = current_parsed(match_documents, "content.matchFacts.teamForm")
    form = F.col("doc.content.matchFacts.teamForm")
    sides = docs.select("match_id", F.inline(F.array(
        F.struct(F.lit("home").alias("team_side"), F.get(form, 0).alias("entries")),
        F.struct(F.lit("away").alias("team_side"), F.get(form, 1).alias("entries")))))
    rows = sides.select("match_id", "team_side", F.posexplode("entries").alias("form_seq", "f"))
    f = F.col("f")
    return rows.select(
        "match_id", "team_side", F.col("form_seq").cast("int").alias("form_seq"),
        to_int(f["result"]).alias("result"), f["resultString"].alias("result_string"),
        f["score"].alias("score"), to_utc_timestamp(f["date"]["utcTime"]).alias("form_time"),
        to_long(f["home"]["id"]).alias("form_home_team_id"),
        to_long(f["away"]["id"]).alias("form_away_team_id"))


# -------------------------------------------------------------- head_to_head

SCORE_PATTERN = r"^([0-9]+)\s*-\s*([0-9]+)$"


def head_to_head(match_documents: DataFrame) -> DataFrame:
    """Earlier meetings listed in each document, with the score split into goals."""
    docs = current_parsed(match_documents, "content.h2h")
    rows = docs.select("match_id", F.posexplode("doc.content.h2h.matches").alias("seq", "m"))
    m = F.col("m")
    score = m["status"]["scoreStr"]
    valid = score.rlike(SCORE_PATTERN)
    return rows.select(
        "match_id", F.col("seq").cast("int").alias("seq"),
        to_utc_timestamp(m["time"]["utcTime"]).alias("meeting_time"),
        to_long(m["home"]["id"]).alias("home_team_id"), to_long(m["away"]["id"]).alias("away_team_id"),
        score.alias("score_str"),
        F.when(valid, F.regexp_extract(score, SCORE_PATTERN, 1).try_cast("int")).alias("home_goals"),
        F.when(valid, F.regexp_extract(score, SCORE_PATTERN, 2).try_cast("int")).alias("away_goals"))


# ------------------------------------------------------------ round_fixtures

def round_fixtures(match_documents: DataFrame) -> DataFrame:
    """Fixtures of the same round, one row per fixture id, from the latest listing.

    The latest listing is picked by ``max`` over a struct led by the listing
    document's kickoff and match id, an aggregate with map-side combine, so a
    fixture listed by many documents never gathers its listings in one place.
    """
    docs = current_parsed(match_documents, "general.matchTimeUTCDate", "content.matchFacts.matchesInRound")
    listings = docs.select("match_id", kickoff(F.col("doc")).alias("listed_kickoff"),
                           F.explode("doc.content.matchFacts.matchesInRound").alias("r"))
    r = F.col("r")
    rows = listings.select(
        to_long(r["id"]).alias("fixture_id"),
        F.struct(
            F.col("listed_kickoff"), F.col("match_id").alias("listed_by_match_id"),
            to_long(r["league"]["id"]).alias("league_id"), r["roundId"].alias("round_id"),
            to_utc_timestamp(r["utcTime"]).alias("kickoff"),
            to_long(r["home"]["id"]).alias("home_team_id"), to_long(r["away"]["id"]).alias("away_team_id"),
            to_int(r["homeScore"]).alias("home_score"), to_int(r["awayScore"]).alias("away_score"),
        ).alias("listing")).where(F.col("fixture_id").isNotNull())
    latest = rows.groupBy("fixture_id").agg(F.max("listing").alias("listing"))
    return latest.select("fixture_id", "listing.*").drop("listed_kickoff")


# ------------------------------------------------------------- match_context

def _event_count(events_by_name: Column) -> Column:
    counted = F.aggregate(F.map_values(events_by_name), F.lit(0),
                          lambda acc, a: acc + F.coalesce(F.size(a), F.lit(0)))
    return F.coalesce(counted, F.lit(0))


def match_context_from(docs: DataFrame) -> DataFrame:
    info = F.col("doc.content.matchFacts.infoBox")
    lineup = F.col("doc.content.lineup")
    events = F.col("doc.header.events")
    return docs.select(
        "match_id", info["Referee"]["text"].alias("referee_name"),
        info["Referee"]["country"].alias("referee_country"),
        to_long(info["Tournament"]["id"]).alias("tournament_id"),
        info["Tournament"]["roundName"].alias("tournament_round"),
        number_or_object_int(info["Attendance"], "number").alias("attendance"),
        to_long(lineup["homeTeam"]["coach"]["id"]).alias("home_coach_id"),
        lineup["homeTeam"]["coach"]["name"].alias("home_coach_name"),
        to_long(lineup["awayTeam"]["coach"]["id"]).alias("away_coach_id"),
        lineup["awayTeam"]["coach"]["name"].alias("away_coach_name"),
        _event_count(events["homeTeamRedCards"]).alias("home_red_cards"),
        _event_count(events["awayTeamRedCards"]).alias("away_red_cards"))


def match_context(match_documents: DataFrame) -> DataFrame:
    """Per match: referee, tournament, coaches, attendance and red card counts."""
    docs = current_parsed(match_documents, "content.matchFacts.infoBox", "content.lineup.homeTeam.coach",
                          "content.lineup.awayTeam.coach", "header.events")
    return match_context_from(docs)
