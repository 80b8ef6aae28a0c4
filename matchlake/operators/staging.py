"""Staging tables: flat relations over the current documents.

Each table is one projection (plus a generator where a document holds many
rows) over the parsed current documents, so building them costs one scan and
no shuffle beyond the choice of the current copy. Column expressions live in
small helpers so the marts can build the same columns in the same pass
instead of joining staging tables back together on ``match_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import labels
from matchlake.functions.json import path_match_id
from matchlake.functions.values import (
    first_event_time, ids_in_order, number_or_object_int, object_field, text_or_object_field,
    to_double, to_int, to_long, to_utc_timestamp,
)
from matchlake.operators.documents import current_parsed, general_text, once, sub_schema


# Document parts each table reads (see ``documents.sub_schema``).
MATCH_PARTS = ("general", "header.teams", "header.status", "content.lineup")
TEAM_PARTS = ("general", "content.matchFacts.infoBox", "seo")
LEAGUE_PARTS = ("general",)
PLAYER_PARTS = ("content.lineup",)
STATS_PARTS = ("general", "content.stats")


def run_timestamp(run_ts=None) -> Column:
    """The audit timestamp of a run: a fixed value when given, else now."""
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, Column):
        return run_ts
    return F.lit(run_ts).cast("timestamp")


# ---------------------------------------------------------------- raw_matches

def raw_matches(match_documents: DataFrame) -> DataFrame:
    """Flatten ``general`` of every landed row whose body is an object with general.

    Repeats stay: this is the per-file view, keeping both the id in the path
    (``match_id``) and the id inside the document (``general_match_id``).
    """
    g = F.col("doc.general")
    # One tokenizer pass over the body keeps ``general`` as text; only that small object is
    # parsed again: with its schema, and as a variant, which knows the type of each value.
    probed = (match_documents
              .select("source_file", "loaded_at", once(general_text(F.col("body")), "_p"))
              .where(F.col("_p.general").isNotNull()))
    typed = probed.select("source_file", "loaded_at", "_p", once(F.try_parse_json("_p.general"), "typed"))
    parsed = typed.select("source_file", "loaded_at", "typed", F.struct(
        F.from_json(F.col("_p.general"), sub_schema("general")["general"].dataType).alias("general")).alias("doc"))

    def text(path: str) -> Column:
        """The field at a path if it is text; numbers, lists and objects give null."""
        value = g
        for name in path.split("."):
            value = value[name]
        kind = F.schema_of_variant(F.try_variant_get("typed", f"$.{path}", "variant"))
        return F.when(F.coalesce(kind == "STRING", F.lit(True)), value)

    colors = [text(f"teamColors.{mode}.{side}").alias(f"{name}_{side}")
              for mode, name in (("darkMode", "team_color_dark"), ("lightMode", "team_color_light"),
                                 ("fontDarkMode", "font_color_dark"), ("fontLightMode", "font_color_light"))
              for side in ("home", "away")]
    return parsed.select(
        path_match_id(F.col("source_file")).alias("match_id"),
        "source_file",
        to_long(g["matchId"]).alias("general_match_id"),
        text("matchName").alias("match_name"),
        to_int(g["matchRound"]).alias("match_round"),
        *colors,
        to_int(g["leagueId"]).alias("league_id"),
        text("leagueName").alias("league_name"),
        text("leagueRoundName").alias("league_round_name"),
        to_int(g["parentLeagueId"]).alias("parent_league_id"),
        text("countryCode").alias("country_code"),
        text("homeTeam.name").alias("home_team_name"),
        to_int(g["homeTeam"]["id"]).alias("home_team_id"),
        text("awayTeam.name").alias("away_team_name"),
        to_int(g["awayTeam"]["id"]).alias("away_team_id"),
        text("coverageLevel").alias("coverage_level"),
        text("matchTimeUTC").alias("match_time_utc"),
        to_utc_timestamp(g["matchTimeUTCDate"]).alias("match_time_utc_date"),
        g["started"].alias("started"),
        g["finished"].alias("finished"),
        "loaded_at",
    )


# --------------------------------------------------------------- fact_matches

def kickoff(doc: Column) -> Column:
    return to_utc_timestamp(doc["general"]["matchTimeUTCDate"])


def season(doc: Column) -> Column:
    return doc["general"]["parentLeagueSeason"]


def match_columns(doc: Column, run_ts: Column) -> dict[str, Column]:
    """The fact_matches columns of one parsed document, by name."""
    g, h, lineup = doc["general"], doc["header"], doc["content"]["lineup"]
    return {
        "match_name": g["matchName"],
        "match_round": to_int(g["matchRound"]),
        "match_time_utc": kickoff(doc),
        "league_id": to_int(g["leagueId"]),
        "home_team_id": to_int(g["homeTeam"]["id"]),
        "away_team_id": to_int(g["awayTeam"]["id"]),
        "home_score": to_int(F.get(h["teams"], 0)["score"]),
        "away_score": to_int(F.get(h["teams"], 1)["score"]),
        "home_formation": lineup["homeTeam"]["formation"],
        "away_formation": lineup["awayTeam"]["formation"],
        "home_lineup": ids_in_order(lineup["homeTeam"]["starters"]),
        "away_lineup": ids_in_order(lineup["awayTeam"]["starters"]),
        "country_code": g["countryCode"],
        "match_status": labels.match_status(h["status"]),
        "inserted_at": run_ts,
        "updated_at": run_ts,
    }


def fact_matches_from(docs: DataFrame, run_ts=None) -> DataFrame:
    cols = match_columns(F.col("doc"), run_timestamp(run_ts))
    return docs.select("match_id", *[c.alias(n) for n, c in cols.items()])


def fact_matches(match_documents: DataFrame, run_ts=None) -> DataFrame:
    """One row per current document: ids, kickoff, scores, formations, line-ups, status."""
    docs = current_parsed(match_documents, *MATCH_PARTS)
    return fact_matches_from(docs, run_ts)


# ------------------------------------------------------------------ dim_teams

def stadium_columns(doc: Column) -> dict[str, Column]:
    """Stadium and attendance of the home side, from the info box and SEO block."""
    info = doc["content"]["matchFacts"]["infoBox"]
    seo = doc["seo"]["eventJSONLD"]
    stadium = info["Stadium"]
    return {
        "stadium_name": text_or_object_field(stadium, "name"),
        "stadium_city": F.coalesce(seo["location"]["address"]["addressLocality"],
                                   object_field(stadium, "city")),
        "stadium_capacity": number_or_object_int(info["Attendance"], "number"),
        "stadium_lat": F.coalesce(to_double(seo["location"]["latitude"]), to_double(seo["latitude"]),
                                  to_double(object_field(stadium, "lat"))),
        "stadium_lon": F.coalesce(to_double(seo["location"]["longitude"]), to_double(seo["longitude"]),
                                  to_double(object_field(stadium, "long"))),
    }


TEAM_COLUMNS = ["team_id", "team_name", "country_code", "stadium_name", "stadium_city",
                "stadium_capacity", "stadium_lat", "stadium_lon", "team_side"]


def team_rows(doc: Column) -> Column:
    """Array of the home and away team structs of one document."""
    g = doc["general"]
    stadium = stadium_columns(doc)

    def side(team: Column, name: str, with_stadium: bool) -> Column:
        fields = [to_int(team["id"]).alias("team_id"), team["name"].alias("team_name"),
                  g["countryCode"].alias("country_code")]
        for col_name, expr in stadium.items():
            value = expr if with_stadium else F.lit(None).cast(
                "int" if col_name == "stadium_capacity" else
                "double" if col_name in ("stadium_lat", "stadium_lon") else "string")
            fields.append(value.alias(col_name))
        fields.append(F.lit(name).alias("team_side"))
        return F.struct(*fields)

    return F.array(side(g["homeTeam"], "home", True), side(g["awayTeam"], "away", False))


def dim_teams_from(docs: DataFrame, run_ts=None) -> DataFrame:
    return (docs.select("match_id", F.inline(team_rows(F.col("doc"))))
            .withColumn("inserted_at", run_timestamp(run_ts)))


def dim_teams(match_documents: DataFrame, run_ts=None) -> DataFrame:
    """Exactly two rows per match, home then away; stadium fields on the home row."""
    docs = current_parsed(match_documents, *TEAM_PARTS)
    return dim_teams_from(docs, run_ts)


def union_team_sides(docs: DataFrame, run_ts=None) -> DataFrame:
    """The team rows built as home rows plus away rows (typed nulls for the stadium).

    Same rows as :func:`dim_teams_from`, which builds both sides in one
    generator pass; this form reads the documents twice and exists for
    callers that assemble sides separately.
    """
    rows = dim_teams_from(docs, run_ts)
    home = rows.where(F.col("team_side") == "home")
    away = rows.where(F.col("team_side") == "away").select(
        "match_id", "team_id", "team_name", "country_code", "team_side", "inserted_at")
    return home.unionByName(away, allowMissingColumns=True).select(rows.columns)


def teams_by_side(teams: DataFrame, side: str) -> DataFrame:
    """Team rows of one side, named for that side: ``home_team_id``, ``home_stadium_name``..."""
    rows = teams.where(F.col("team_side") == side)
    keep = ["team_id", "team_name"] + (["stadium_name", "stadium_city"] if side == "home" else [])
    return rows.select("match_id", *[F.col(c).alias(f"{side}_{c}") for c in keep])


# ---------------------------------------------------------------- dim_leagues

def league_candidates(docs: DataFrame) -> DataFrame:
    """One narrow row per document with a league: the league attributes and their recency."""
    g = F.col("doc.general")
    return docs.select(
        "match_id", to_int(g["leagueId"]).alias("league_id"),
        F.struct(kickoff(F.col("doc")).alias("kickoff"), F.col("match_id")).alias("_order"),
        F.struct(g["leagueName"].alias("league_name"), g["countryCode"].alias("country_code"),
                 to_int(g["parentLeagueId"]).alias("parent_league_id"),
                 g["parentLeagueName"].alias("parent_league_name")).alias("_attrs"),
    ).where(F.col("league_id").isNotNull())


def latest_leagues(candidates: DataFrame, run_ts=None) -> DataFrame:
    """Per league id, the attributes of its latest match (kickoff, then match id)."""
    latest = candidates.groupBy("league_id").agg(F.max_by("_attrs", "_order").alias("_attrs"))
    return latest.select("league_id", "_attrs.*", run_timestamp(run_ts).alias("inserted_at"))


def dim_leagues_from(docs: DataFrame, run_ts=None) -> DataFrame:
    return latest_leagues(league_candidates(docs), run_ts)


def dim_leagues(match_documents: DataFrame, run_ts=None) -> DataFrame:
    """One row per league id, named as in its latest match (renames collapse)."""
    return dim_leagues_from(current_parsed(match_documents, *LEAGUE_PARTS), run_ts)


# ---------------------------------------------------------------- dim_players

PLAYER_COLUMNS = ["team_id", "team_name", "side", "role", "player_id", "player_name",
                  "first_name", "last_name", "age", "country_name", "country_code",
                  "position_id", "usual_position_id", "shirt_number", "rating",
                  "sub_in_time", "sub_out_time", "unavailability_type", "expected_return"]


def _squad(team: Column, side: str, role: str) -> Column:
    """Array of player structs for one list (starters, subs, unavailable) of one side."""
    source = {"starter": "starters", "sub": "subs", "unavailable": "unavailable"}[role]

    def player(p: Column) -> Column:
        perf = p["performance"]
        return F.struct(
            to_int(team["id"]).alias("team_id"), team["name"].alias("team_name"),
            F.lit(side).alias("side"), F.lit(role).alias("role"),
            to_long(p["id"]).alias("player_id"), p["name"].alias("player_name"),
            p["firstName"].alias("first_name"), p["lastName"].alias("last_name"),
            to_int(p["age"]).alias("age"), p["countryName"].alias("country_name"),
            p["countryCode"].alias("country_code"),
            (to_int(p["positionId"]) if role == "starter" else F.lit(None).cast("int")).alias("position_id"),
            to_int(p["usualPlayingPositionId"]).alias("usual_position_id"),
            p["shirtNumber"].alias("shirt_number"),
            (to_double(perf["rating"]) if role != "unavailable" else F.lit(None).cast("double")).alias("rating"),
            (first_event_time(perf["substitutionEvents"], "subIn") if role == "sub"
             else F.lit(None).cast("int")).alias("sub_in_time"),
            (first_event_time(perf["substitutionEvents"], "subOut") if role == "starter"
             else F.lit(None).cast("int")).alias("sub_out_time"),
            (p["unavailability"]["type"] if role == "unavailable" else F.lit(None).cast("string")).alias("unavailability_type"),
            (p["unavailability"]["expectedReturn"] if role == "unavailable" else F.lit(None).cast("string")).alias("expected_return"),
        )

    return F.transform(team[source], player)


def squad_rows(doc: Column) -> Column:
    """All squad entries of a document: starters, subs, unavailable of both sides."""
    lineup = doc["content"]["lineup"]
    parts = []
    for side_key, side in (("homeTeam", "home"), ("awayTeam", "away")):
        for role in ("starter", "sub", "unavailable"):
            parts.append(_squad(lineup[side_key], side, role))
    return F.flatten(F.filter(F.array(*parts), lambda a: a.isNotNull()))


def dim_players_from(docs: DataFrame, run_ts=None) -> DataFrame:
    return (docs.select("match_id", F.inline(squad_rows(F.col("doc"))))
            .withColumn("inserted_at", run_timestamp(run_ts)))


def dim_players(match_documents: DataFrame, run_ts=None) -> DataFrame:
    """One row per squad entry per match, repeats kept."""
    return dim_players_from(current_parsed(match_documents, *PLAYER_PARTS), run_ts)


# ----------------------------------------------------------------- fact_stats

def stat_values(raw_pair: Column) -> Column:
    """The ``[home, away]`` value pair, kept as raw JSON text, as an array of text."""
    return F.from_json(raw_pair, "array<string>")


def period_items(doc: Column, period: str) -> Column:
    """``Periods[period].stats`` of a document; null when the period is absent."""
    return F.try_element_at(doc["content"]["stats"]["Periods"], F.lit(period))["stats"]


def fact_stats_from(docs: DataFrame, period: str = "All", run_ts=None) -> DataFrame:
    g = F.col("doc.general")
    categories = docs.select(
        "match_id",
        to_int(g["homeTeam"]["id"]).alias("home_team_id"),
        to_int(g["awayTeam"]["id"]).alias("away_team_id"),
        F.explode(period_items(F.col("doc"), period)).alias("category"))
    items = categories.select("match_id", "home_team_id", "away_team_id",
                              F.col("category.title").alias("stat_category"),
                              F.explode("category.stats").alias("item"))
    values = stat_values(F.col("item.stats"))
    return (items.where(~F.col("item.type").eqNullSafe("title"))
            .select("match_id", "home_team_id", "away_team_id",
                    F.lit(period).alias("period"), "stat_category",
                    F.col("item.key").alias("stat_key"),
                    F.col("item.title").alias("stat_name"),
                    F.get(values, 0).alias("home_value"),
                    F.get(values, 1).alias("away_value"),
                    F.col("item.highlighted").alias("is_highlighted"),
                    run_timestamp(run_ts).alias("inserted_at")))


def fact_stats(match_documents: DataFrame, period: str = "All", run_ts=None) -> DataFrame:
    """One row per statistic item of one period; values stay text."""
    return fact_stats_from(current_parsed(match_documents, *STATS_PARTS), period, run_ts)


def fact_stat_values(match_documents: DataFrame) -> DataFrame:
    """The value/total/type unnest of period All, title items included."""
    docs = current_parsed(match_documents, "content.stats")
    categories = docs.select("match_id", F.explode(period_items(F.col("doc"), "All")).alias("category"))
    items = categories.select("match_id", F.col("category.key").alias("stat_key"),
                              F.explode("category.stats").alias("item"))
    return items.select("match_id", F.lit("all_periods").alias("period"), "stat_key",
                        F.col("item.key").alias("stat_name"),
                        to_double(F.col("item.stat.value")).alias("value"),
                        to_double(F.col("item.stat.total")).alias("total"),
                        F.col("item.stat.type").alias("stat_type"))
