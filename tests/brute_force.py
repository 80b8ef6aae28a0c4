"""Plain-Python versions of the jobs, for checking the Spark results.

Rows are read with pyarrow and every rule is applied with ``json`` and
dicts, one document at a time. Nothing here shares code with the library.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

INT_TEXT = re.compile(r"-?[0-9]+")
NUM_TEXT = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def read(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_long(v, bits=64):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        value = v
    elif isinstance(v, str) and INT_TEXT.fullmatch(v):
        value = int(v)
    else:
        return None
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def as_int(v):
    return as_long(v, 32)


def as_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM_TEXT.fullmatch(v):
        return float(v)
    return None


def as_bool(v):
    return v if isinstance(v, bool) else None


def as_ts(v):
    if not isinstance(v, str):
        return None
    try:
        parsed = datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc)


def get(d, *path):
    for key in path:
        if isinstance(key, int):
            if not isinstance(d, list) or key >= len(d):
                return None
            d = d[key]
        else:
            if not isinstance(d, dict):
                return None
            d = d.get(key)
    return d


def obj(v):
    return v if isinstance(v, dict) else {}


def arr(v):
    return v if isinstance(v, list) else []


def load(body):
    if body is None:
        return None, "empty"
    if body.strip() == "":
        return None, "empty"
    try:
        return json.loads(body), "ok"
    except ValueError:
        return None, "corrupt"


def path_id(path):
    m = re.search(r"([0-9]+)\.json$", path or "")
    return as_long(m.group(1)) if m else None


# ----------------------------------------------------------------- documents

def parse_status_rows(docs):
    out = []
    for r in docs:
        d, status = load(r["body"])
        mid = None
        if status == "ok":
            if not isinstance(d, dict):
                status = "not_object"
            elif get(d, "general") is None or not isinstance(d.get("general"), dict):
                status = "no_general"
            else:
                mid = as_long(get(d, "general", "matchId"))
        out.append((r["source_file"], r["loaded_at"], status, mid, path_id(r["source_file"])))
    return out


def current_documents(docs):
    groups = defaultdict(list)
    for r in docs:
        d, status = load(r["body"])
        if status != "ok" or not isinstance(d, dict) or not isinstance(d.get("general"), dict):
            continue
        mid = as_long(d["general"].get("matchId"))
        if mid is None:
            continue
        groups[mid].append(r)
    out = {}
    for mid, rows in groups.items():
        best = max(rows, key=lambda r: (r["loaded_at"], r["source_file"], r["body"]))
        out[mid] = dict(best, n_rows=len(rows), n_files=len({r["source_file"] for r in rows}),
                        doc=json.loads(best["body"]))
    return out


# ------------------------------------------------------------------- staging

def status_of(d):
    s = obj(get(d, "header", "status"))
    for flag in ("finished", "started", "cancelled"):
        if s.get(flag) is True:
            return flag
    return "scheduled"


def fact_match(mid, d):
    g = obj(d.get("general"))
    teams = arr(get(d, "header", "teams"))
    lineup = obj(get(d, "content", "lineup"))

    def ids(side):
        return [as_long(p.get("id")) if isinstance(p, dict) else None
                for p in arr(obj(lineup.get(side)).get("starters"))]

    return {
        "match_id": mid, "match_name": as_text(g.get("matchName")), "match_round": as_int(g.get("matchRound")),
        "match_time_utc": as_ts(g.get("matchTimeUTCDate")), "league_id": as_int(g.get("leagueId")),
        "home_team_id": as_int(get(g, "homeTeam", "id")), "away_team_id": as_int(get(g, "awayTeam", "id")),
        "home_score": as_int(get(teams, 0, "score")), "away_score": as_int(get(teams, 1, "score")),
        "home_formation": as_text(get(lineup, "homeTeam", "formation")),
        "away_formation": as_text(get(lineup, "awayTeam", "formation")),
        "home_lineup": ids("homeTeam"), "away_lineup": ids("awayTeam"),
        "country_code": as_text(g.get("countryCode")), "match_status": status_of(d),
    }


def stadium(d):
    info = obj(get(d, "content", "matchFacts", "infoBox"))
    seo = obj(get(d, "seo", "eventJSONLD"))
    st = info.get("Stadium")
    att = info.get("Attendance")
    name = st if isinstance(st, str) else as_text(get(st, "name")) if isinstance(st, dict) else None
    city = as_text(get(seo, "location", "address", "addressLocality"))
    if city is None and isinstance(st, dict):
        city = as_text(st.get("city"))
    cap = as_int(att) if not isinstance(att, dict) else as_int(att.get("number"))

    def coord(a, b):
        for v in (get(seo, "location", a), seo.get(a), get(st, b) if isinstance(st, dict) else None):
            x = as_double(v)
            if x is not None:
                return x
        return None

    return {"stadium_name": name, "stadium_city": city, "stadium_capacity": cap,
            "stadium_lat": coord("latitude", "lat"), "stadium_lon": coord("longitude", "long")}


def dim_teams(current):
    out = []
    for mid, r in current.items():
        d = r["doc"]
        g = obj(d.get("general"))
        st = stadium(d)
        for side, key in (("home", "homeTeam"), ("away", "awayTeam")):
            t = obj(g.get(key))
            row = {"match_id": mid, "team_id": as_int(t.get("id")), "team_name": as_text(t.get("name")),
                   "country_code": as_text(g.get("countryCode")), "team_side": side}
            row.update(st if side == "home" else {k: None for k in st})
            out.append(row)
    return out


def dim_leagues(current):
    best = {}
    for mid, r in current.items():
        g = obj(r["doc"].get("general"))
        lid = as_int(g.get("leagueId"))
        if lid is None:
            continue
        ko = as_ts(g.get("matchTimeUTCDate"))
        key = (ko is not None, ko or datetime.min.replace(tzinfo=timezone.utc), mid)
        if lid not in best or key > best[lid][0]:
            best[lid] = (key, {"league_id": lid, "league_name": as_text(g.get("leagueName")),
                               "country_code": as_text(g.get("countryCode")),
                               "parent_league_id": as_int(g.get("parentLeagueId")),
                               "parent_league_name": as_text(g.get("parentLeagueName"))})
    return [v for _, v in best.values()]


def first_time(p, kind):
    for e in arr(get(p, "performance", "substitutionEvents")):
        if isinstance(e, dict) and e.get("type") == kind:
            return as_int(e.get("time"))
    return None


def dim_players(current):
    out = []
    for mid, r in current.items():
        lineup = obj(get(r["doc"], "content", "lineup"))
        for key, side in (("homeTeam", "home"), ("awayTeam", "away")):
            team = lineup.get(key)
            if not isinstance(team, dict):
                continue
            for lst, role in (("starters", "starter"), ("subs", "sub"), ("unavailable", "unavailable")):
                for p in arr(team.get(lst)):
                    p = obj(p)
                    out.append({
                        "match_id": mid, "team_id": as_int(team.get("id")), "team_name": as_text(team.get("name")),
                        "side": side, "role": role, "player_id": as_long(p.get("id")),
                        "player_name": as_text(p.get("name")), "first_name": as_text(p.get("firstName")),
                        "last_name": as_text(p.get("lastName")), "age": as_int(p.get("age")),
                        "country_name": as_text(p.get("countryName")), "country_code": as_text(p.get("countryCode")),
                        "position_id": as_int(p.get("positionId")) if role == "starter" else None,
                        "usual_position_id": as_int(p.get("usualPlayingPositionId")),
                        "shirt_number": as_text(p.get("shirtNumber")),
                        "rating": as_double(get(p, "performance", "rating")) if role != "unavailable" else None,
                        "sub_in_time": first_time(p, "subIn") if role == "sub" else None,
                        "sub_out_time": first_time(p, "subOut") if role == "starter" else None,
                        "unavailability_type": as_text(get(p, "unavailability", "type")) if role == "unavailable" else None,
                        "expected_return": as_text(get(p, "unavailability", "expectedReturn")) if role == "unavailable" else None,
                    })
    return out


def fact_stats(current, period="All"):
    out = []
    for mid, r in current.items():
        d = r["doc"]
        g = obj(d.get("general"))
        per = get(d, "content", "stats", "Periods", period)
        for cat in arr(get(per, "stats")):
            cat = obj(cat)
            for item in arr(cat.get("stats")):
                item = obj(item)
                if item.get("type") == "title":
                    continue
                vals = item.get("stats")
                out.append({
                    "match_id": mid, "home_team_id": as_int(get(g, "homeTeam", "id")),
                    "away_team_id": as_int(get(g, "awayTeam", "id")), "period": period,
                    "stat_category": as_text(cat.get("title")), "stat_key": as_text(item.get("key")),
                    "stat_name": as_text(item.get("title")),
                    "home_value": as_text(get(vals, 0)), "away_value": as_text(get(vals, 1)),
                    "is_highlighted": as_text(item.get("highlighted"))})
    return out


def result_label(h, a):
    if h is None or a is None:
        return None
    return "home_win" if h > a else "away_win" if h < a else "draw"


def rating_band(r):
    if r is None:
        return "poor"
    return "excellent" if r >= 7.5 else "good" if r >= 6.5 else "average" if r >= 5.5 else "poor"


def mart_match_details(current):
    leagues = {r["league_id"]: r for r in dim_leagues(current)}
    teams = defaultdict(dict)
    for t in dim_teams(current):
        teams[t["match_id"]][t["team_side"]] = t
    out = []
    for mid, r in current.items():
        m = fact_match(mid, r["doc"])
        lg = leagues.get(m["league_id"], {})
        home, away = teams[mid].get("home", {}), teams[mid].get("away", {})
        out.append({"match_id": mid, "match_datetime": m["match_time_utc"], "league_name": lg.get("league_name"),
                    "parent_league_name": lg.get("parent_league_name"), "home_team_name": home.get("team_name"),
                    "away_team_name": away.get("team_name"), "stadium_name": home.get("stadium_name"),
                    "result": result_label(m["home_score"], m["away_score"]),
                    "home_score": m["home_score"], "away_score": m["away_score"],
                    "match_status": m["match_status"]})
    return out


# ---------------------------------------------------------------- extraction

def team_season_worklist(configs):
    best = {}
    for c in configs:
        for s in c["seasons"] or []:
            if s is None:
                continue
            key = (c["team_id"], s)
            if key not in best or c["config_path"] < best[key]["config_path"]:
                best[key] = c
    return [{"team_id": t, "season": s, "team_name": c["team_name"].strip(), "league_id": c["league_id"],
             "season_folder": s.replace("/", "_")} for (t, s), c in best.items()]


def league_fixtures(payloads):
    best = {}
    for p in payloads:
        try:
            d = json.loads(p["payload"]) if p["payload"] is not None else None
        except ValueError:
            continue
        for f in arr(get(d, "fixtures", "allMatches")):
            if not isinstance(f, dict):
                continue
            fid = as_long(f.get("id"))
            if fid is None:
                continue
            key = (p["fetched_at"], p["league_id"], p["season"])
            row = {"fixture_id": fid, "league_id": p["league_id"], "season": p["season"],
                   "fetched_at": p["fetched_at"], "home_team_id": as_long(get(f, "home", "id")),
                   "away_team_id": as_long(get(f, "away", "id")),
                   "home_team_name": as_text(get(f, "home", "name")), "away_team_name": as_text(get(f, "away", "name")),
                   "kickoff": as_ts(get(f, "status", "utcTime")),
                   "finished": get(f, "status", "finished") is True, "cancelled": get(f, "status", "cancelled") is True,
                   "score_str": as_text(get(f, "status", "scoreStr"))}
            if fid not in best or key > best[fid][0]:
                best[fid] = (key, row)
    return [v for _, v in best.values()]


def team_fixtures(configs, payloads):
    tasks = {(w["team_id"], w["season"]): w for w in team_season_worklist(configs)}
    out = []
    for f in league_fixtures(payloads):
        for side, team, opp in (("home", f["home_team_id"], f["away_team_id"]),
                                ("away", f["away_team_id"], f["home_team_id"])):
            if side == "away" and team == f["home_team_id"]:
                continue
            w = tasks.get((team, f["season"]))
            if w is not None and w["league_id"] == f["league_id"]:
                out.append({"team_id": team, "season": f["season"], "fixture_id": f["fixture_id"], "side": side,
                            "opponent_id": opp, "kickoff": f["kickoff"], "finished": f["finished"]})
    return out


# ------------------------------------------------------------------ features

def team_match_results(current):
    out = []
    for mid, r in current.items():
        d = r["doc"]
        m = fact_match(mid, d)
        if m["match_status"] != "finished" or None in (m["home_score"], m["away_score"], m["home_team_id"],
                                                        m["away_team_id"], m["match_time_utc"]):
            continue
        season = as_text(get(d, "general", "parentLeagueSeason"))
        for home in (True, False):
            gf, ga = (m["home_score"], m["away_score"]) if home else (m["away_score"], m["home_score"])
            out.append({"team_id": m["home_team_id"] if home else m["away_team_id"], "match_id": mid,
                        "opponent_id": m["away_team_id"] if home else m["home_team_id"],
                        "kickoff": m["match_time_utc"], "season": season, "league_id": m["league_id"],
                        "is_home": home, "goals_for": gf, "goals_against": ga,
                        "result": "win" if gf > ga else "draw" if gf == ga else "loss",
                        "points": 3 if gf > ga else 1 if gf == ga else 0})
    return out


def rolling_form(results, n=5):
    by_team = defaultdict(list)
    for r in results:
        by_team[r["team_id"]].append(r)
    out = []
    for team, rows in by_team.items():
        rows.sort(key=lambda r: (r["kickoff"], r["match_id"]))
        for i, r in enumerate(rows):
            prev = [p for p in rows[:i] if p["match_id"] != r["match_id"]][-n:]
            mean = (lambda k: sum(p[k] for p in prev) / len(prev)) if prev else (lambda k: None)
            out.append({"team_id": team, "match_id": r["match_id"], "form_matches": len(prev),
                        "form_goals_for": mean("goals_for"), "form_goals_against": mean("goals_against"),
                        "form_points": mean("points")})
    return out


def opponent_strength(results):
    by_team = defaultdict(list)
    for r in results:
        by_team[r["team_id"]].append(r)
    for rows in by_team.values():
        rows.sort(key=lambda r: (r["kickoff"], r["match_id"]))
    out = []
    for r in results:
        opp_rows = by_team[r["opponent_id"]]
        prior = [o for o in opp_rows if (o["kickoff"], o["match_id"]) < (r["kickoff"], r["match_id"])]
        out.append({"team_id": r["team_id"], "match_id": r["match_id"], "opponent_id": r["opponent_id"],
                    "opp_matches": len(prior),
                    "opp_ppg": sum(o["points"] for o in prior) / len(prior) if prior else None})
    return out


def league_table(results):
    agg = defaultdict(lambda: defaultdict(int))
    for r in results:
        a = agg[(r["league_id"], r["season"], r["team_id"])]
        a["played"] += 1
        a["won"] += r["result"] == "win"
        a["drawn"] += r["result"] == "draw"
        a["lost"] += r["result"] == "loss"
        a["goals_for"] += r["goals_for"]
        a["goals_against"] += r["goals_against"]
        a["points"] += r["points"]
    out = []
    for (lg, season, team), a in agg.items():
        a["goal_difference"] = a["goals_for"] - a["goals_against"]
        out.append(dict(a, league_id=lg, season=season, team_id=team))
    for row in out:
        key = (row["points"], row["goal_difference"], row["goals_for"])
        row["position"] = 1 + sum(1 for o in out if (o["league_id"], o["season"]) == (row["league_id"], row["season"])
                                  and (o["points"], o["goal_difference"], o["goals_for"]) > key)
    return out


def elo(results, k=20.0, start=1500.0):
    home_rows = sorted((r for r in results if r["is_home"]), key=lambda r: (r["kickoff"], r["match_id"]))
    rating, peak, count = {}, {}, defaultdict(int)
    for r in home_rows:
        h, a = r["team_id"], r["opponent_id"]
        rh, ra = rating.get(h, start), rating.get(a, start)
        eh = 1 / (1 + 10 ** ((ra - rh) / 400))
        sh = 1.0 if r["result"] == "win" else 0.5 if r["result"] == "draw" else 0.0
        rating[h], rating[a] = rh + k * (sh - eh), ra - k * (sh - eh)
        for t in (h, a):
            count[t] += 1
            peak[t] = max(peak.get(t, -math.inf), rating[t])
    return [{"team_id": t, "rating": rating[t], "matches": count[t], "peak_rating": peak[t]} for t in rating]


# --------------------------------------------------------------- collections

def fact_goals(current):
    out = []
    for mid, r in current.items():
        events = obj(get(r["doc"], "header", "events"))
        for field, side in (("homeTeamGoals", "home"), ("awayTeamGoals", "away")):
            for key, lst in obj(events.get(field)).items():
                for ev in arr(lst):
                    ev = obj(ev)
                    score = ev.get("newScore")
                    out.append({"match_id": mid, "event_id": as_long(ev.get("eventId")), "side": side,
                                "scorer_key": key, "player_id": as_long(ev.get("playerId")),
                                "minute": as_int(ev.get("time")), "is_own_goal": ev.get("ownGoal") is True,
                                "home_score_after": as_int(get(score, 0)), "away_score_after": as_int(get(score, 1)),
                                "assist_player_id": as_long(ev.get("assistPlayerId"))})
    return out


def fact_shots(current):
    out = []
    for mid, r in current.items():
        for s in arr(get(r["doc"], "content", "shotmap", "shots")):
            s = obj(s)
            out.append({"match_id": mid, "shot_id": as_long(s.get("id")), "team_id": as_int(s.get("teamId")),
                        "player_id": as_long(s.get("playerId")), "event_type": as_text(s.get("eventType")),
                        "minute": as_int(s.get("min")), "x": as_double(s.get("x")), "y": as_double(s.get("y")),
                        "expected_goals": as_double(s.get("expectedGoals")),
                        "expected_goals_on_target": as_double(s.get("expectedGoalsOnTarget")),
                        "is_on_target": as_bool(s.get("isOnTarget")), "is_own_goal": as_bool(s.get("isOwnGoal"))})
    return out


def match_context(current):
    out = []
    for mid, r in current.items():
        d = r["doc"]
        info = obj(get(d, "content", "matchFacts", "infoBox"))
        att = info.get("Attendance")
        events = obj(get(d, "header", "events"))

        def reds(field):
            return sum(len(arr(v)) for v in obj(events.get(field)).values())

        out.append({"match_id": mid, "referee_name": as_text(get(info, "Referee", "text")),
                    "referee_country": as_text(get(info, "Referee", "country")),
                    "tournament_id": as_long(get(info, "Tournament", "id")),
                    "tournament_round": as_text(get(info, "Tournament", "roundName")),
                    "attendance": as_int(att.get("number")) if isinstance(att, dict) else as_int(att),
                    "home_coach_id": as_long(get(d, "content", "lineup", "homeTeam", "coach", "id")),
                    "home_coach_name": as_text(get(d, "content", "lineup", "homeTeam", "coach", "name")),
                    "away_coach_id": as_long(get(d, "content", "lineup", "awayTeam", "coach", "id")),
                    "away_coach_name": as_text(get(d, "content", "lineup", "awayTeam", "coach", "name")),
                    "home_red_cards": reds("homeTeamRedCards"), "away_red_cards": reds("awayTeamRedCards")})
    return out


def head_to_head(current):
    out = []
    for mid, r in current.items():
        for i, m in enumerate(arr(get(r["doc"], "content", "h2h", "matches"))):
            m = obj(m)
            score = as_text(get(m, "status", "scoreStr"))
            hit = re.fullmatch(r"([0-9]+)\s*-\s*([0-9]+)", score) if isinstance(score, str) else None
            out.append({"match_id": mid, "seq": i, "meeting_time": as_ts(get(m, "time", "utcTime")),
                        "home_team_id": as_long(get(m, "home", "id")), "away_team_id": as_long(get(m, "away", "id")),
                        "score_str": score, "home_goals": int(hit.group(1)) if hit else None,
                        "away_goals": int(hit.group(2)) if hit else None})
    return out


# ------------------------------------------------------------------- reports

def league_and_season(current):
    return {mid: (as_int(get(r["doc"], "general", "leagueId")), as_text(get(r["doc"], "general", "parentLeagueSeason")))
            for mid, r in current.items()}


def top_scorers(current, k=10):
    ls = league_and_season(current)
    goals = defaultdict(int)
    for g in fact_goals(current):
        if not g["is_own_goal"] and g["player_id"] is not None:
            goals[ls[g["match_id"]] + (g["player_id"],)] += 1
    out = []
    for (lg, season, player), n in goals.items():
        rank = 1 + sum(1 for (l2, s2, _), m in goals.items() if (l2, s2) == (lg, season) and m > n)
        if rank <= k:
            out.append({"league_id": lg, "season": season, "player_id": player, "goals": n, "scorer_rank": rank})
    return out


def goal_timing(current):
    ls = league_and_season(current)
    counts = defaultdict(int)
    for g in fact_goals(current):
        if g["minute"] is None:
            continue
        bucket = min(max(math.ceil(g["minute"] / 15), 1), 6)
        counts[ls[g["match_id"]] + (bucket,)] += 1
    totals = defaultdict(int)
    for (lg, s, _), n in counts.items():
        totals[(lg, s)] += n
    return [{"league_id": lg, "season": s, "bucket": b, "goals": n, "share": n / totals[(lg, s)]}
            for (lg, s, b), n in counts.items()]


def player_xg(current):
    agg = {}
    for s in fact_shots(current):
        if s["player_id"] is None or s["is_own_goal"] is True:
            continue
        a = agg.setdefault(s["player_id"], {"shots": 0, "on_target": 0, "goals": 0, "xg": 0.0, "xgot": None})
        a["shots"] += 1
        a["on_target"] += s["is_on_target"] is True
        a["goals"] += s["event_type"] == "Goal"
        if s["expected_goals"] is not None:
            a["xg"] += s["expected_goals"]
        if s["expected_goals_on_target"] is not None:
            a["xgot"] = (a["xgot"] or 0.0) + s["expected_goals_on_target"]
    return [dict(a, player_id=p, goals_minus_xg=a["goals"] - a["xg"]) for p, a in agg.items()]


def comebacks(current):
    goals = defaultdict(list)
    for g in fact_goals(current):
        if g["home_score_after"] is not None and g["away_score_after"] is not None:
            goals[g["match_id"]].append(g)
    out = []
    for mid, r in current.items():
        m = fact_match(mid, r["doc"])
        h, a = m["home_score"], m["away_score"]
        if m["match_status"] != "finished" or h is None or a is None or h == a or not goals[mid]:
            continue
        home_won = h > a
        deficit = max((g["away_score_after"] - g["home_score_after"]) if home_won
                      else (g["home_score_after"] - g["away_score_after"]) for g in goals[mid])
        if deficit > 0:
            out.append({"match_id": mid, "winner_side": "home" if home_won else "away", "max_deficit": deficit,
                        "final_margin": abs(h - a)})
    return out


def team_discipline(current):
    agg = defaultdict(lambda: [0, 0, 0])
    for mid, r in current.items():
        d = r["doc"]
        season = as_text(get(d, "general", "parentLeagueSeason"))
        timeline = arr(get(d, "content", "matchFacts", "events", "events"))
        events = obj(get(d, "header", "events"))
        for side, key, is_home in (("homeTeam", "homeTeamRedCards", True), ("awayTeam", "awayTeamRedCards", False)):
            team = as_int(get(d, "general", side, "id"))
            if team is None:
                continue
            a = agg[(team, season)]
            a[0] += 1
            a[1] += sum(1 for e in timeline if isinstance(e, dict) and e.get("type") == "Card"
                        and e.get("card") == "Yellow" and e.get("isHome") is is_home)
            a[2] += sum(len(arr(v)) for v in obj(events.get(key)).values())
    return [{"team_id": t, "season": s, "matches": a[0], "yellow_cards": a[1], "red_cards": a[2]}
            for (t, s), a in agg.items()]


def player_directory(current):
    import unicodedata
    kick = {mid: as_ts(get(r["doc"], "general", "matchTimeUTCDate")) for mid, r in current.items()}
    rows = defaultdict(list)
    for p in dim_players(current):
        if p["player_id"] is not None:
            rows[p["player_id"]].append(p)
    out = []
    low = datetime.min.replace(tzinfo=timezone.utc)
    for pid, ps in rows.items():
        def normal(name):
            return unicodedata.normalize("NFC", name).strip() if name is not None else None
        best = max(ps, key=lambda p: (kick[p["match_id"]] is not None, kick[p["match_id"]] or low, p["match_id"],
                                      normal(p["player_name"]) is not None, normal(p["player_name"]) or ""))
        kicks = [kick[p["match_id"]] for p in ps if kick[p["match_id"]] is not None]
        out.append({"player_id": pid, "player_name": normal(best["player_name"]),
                    "first_seen": min(kicks) if kicks else None, "last_seen": max(kicks) if kicks else None,
                    "entries": len(ps), "teams": len({p["team_id"] for p in ps if p["team_id"] is not None}),
                    "name_variants": len({p["player_name"] for p in ps if p["player_name"] is not None}),
                    "normal_names": len({normal(p["player_name"]) for p in ps if p["player_name"] is not None})})
    return out


def player_season_stats(current):
    seasons = {mid: as_text(get(r["doc"], "general", "parentLeagueSeason")) for mid, r in current.items()}
    agg = defaultdict(lambda: {"starts": 0, "sub_appearances": 0, "unavailable": 0, "r": [], "goals": 0, "assists": 0})
    for p in dim_players(current):
        if p["player_id"] is None:
            continue
        a = agg[(p["player_id"], seasons[p["match_id"]])]
        a["starts"] += p["role"] == "starter"
        a["sub_appearances"] += p["role"] == "sub" and p["sub_in_time"] is not None
        a["unavailable"] += p["role"] == "unavailable"
        if p["role"] in ("starter", "sub") and p["rating"] is not None:
            a["r"].append(p["rating"])
    for g in fact_goals(current):
        if g["player_id"] is not None and not g["is_own_goal"]:
            agg[(g["player_id"], seasons[g["match_id"]])]["goals"] += 1
        if g["assist_player_id"] is not None:
            agg[(g["assist_player_id"], seasons[g["match_id"]])]["assists"] += 1
    return [{"player_id": p, "season": s, "appearances": a["starts"] + a["sub_appearances"], "starts": a["starts"],
             "sub_appearances": a["sub_appearances"], "unavailable": a["unavailable"],
             "avg_rating": sum(a["r"]) / len(a["r"]) if a["r"] else None, "goals": a["goals"], "assists": a["assists"]}
            for (p, s), a in agg.items()]


def quality_rules(current, latest_loaded, run_ts):
    from datetime import timedelta
    leagues = {r["league_id"] for r in dim_leagues(current)}
    players = defaultdict(list)
    for p in dim_players(current):
        players[p["match_id"]].append(p)
    goals = defaultdict(lambda: {"home": 0, "away": 0})
    for g in fact_goals(current):
        goals[g["match_id"]][g["side"]] += 1
    out = set()
    for mid, r in current.items():
        m = fact_match(mid, r["doc"])
        finished = m["match_status"] == "finished"
        scored = m["home_score"] is not None and m["away_score"] is not None
        if m["match_time_utc"] is None:
            out.add(("missing_kickoff", mid))
        if finished and not scored:
            out.add(("finished_without_score", mid))
        if finished and scored and (goals[mid]["home"] != m["home_score"] or goals[mid]["away"] != m["away_score"]):
            out.add(("goals_mismatch", mid))
        if m["home_team_id"] is not None and m["home_team_id"] == m["away_team_id"]:
            out.add(("same_teams", mid))
        if any(p["rating"] is not None and not 0 <= p["rating"] <= 10 for p in players[mid]):
            out.add(("rating_out_of_range", mid))
        if m["league_id"] is None or m["league_id"] not in leagues:
            out.add(("unknown_league", mid))
    if latest_loaded < run_ts - timedelta(days=2):
        out.add(("stale_feed", None))
    return out


def match_result_history(docs):
    """Versions by match, from all rows loaded up to each landing time."""
    landed = defaultdict(list)
    for r in docs:
        d, status = load(r["body"])
        if status == "ok" and isinstance(d, dict) and isinstance(d.get("general"), dict) and as_long(d["general"].get("matchId")) is not None:
            landed[as_long(d["general"]["matchId"])].append((r["loaded_at"], r["source_file"], r["body"], d))
    out = []
    for match_id, rows in landed.items():
        versions = []
        for moment in sorted({r[0] for r in rows}):
            fact = fact_match(match_id, max((r for r in rows if r[0] <= moment), key=lambda r: r[:3])[3])
            state = tuple(fact[c] for c in ("match_time_utc", "home_score", "away_score", "match_status"))
            if not versions or versions[-1][0] != state:
                versions.append((state, moment))
        for n, (state, start) in enumerate(versions, 1):
            end = versions[n][1] if n < len(versions) else None
            out.append(dict(zip(("match_time_utc", "home_score", "away_score", "match_status"), state), match_id=match_id,
                            version=n, valid_from=start, valid_to=end, is_current=end is None))
    return out


def late_data_profile(docs, lookback_days=7):
    versions, seasons = match_result_history(docs), defaultdict(list)
    current = current_documents(docs)
    first = {v["match_id"]: v["valid_from"] for v in versions if v["version"] == 1}
    for v in versions:
        if v["is_current"] and v["match_time_utc"] is not None:
            hours = [(t.timestamp() - v["match_time_utc"].timestamp()) / 3600 for t in (first[v["match_id"]], v["valid_from"])]
            seasons[as_text(get(current[v["match_id"]]["doc"], "general", "parentLeagueSeason"))].append(hours)
    out = []
    for season, delays in seasons.items():
        at = lambda side, q: sorted(d[side] for d in delays)[math.ceil(q * len(delays) / 100) - 1]
        late = lookback_days * 24
        out.append({"season": season, "matches": len(delays), "median_landing_hours": at(0, 50), "p95_landing_hours": at(0, 95),
                    "p95_settling_hours": at(1, 95), "p99_settling_hours": at(1, 99), "late_landings": sum(d[0] > late for d in delays),
                    "late_corrections": sum(d[1] > late >= d[0] for d in delays)})
    return out


def lineup_strength(current):
    squads = [r | {"kickoff": fact_match(r["match_id"], current[r["match_id"]]["doc"])["match_time_utc"]} for r in dim_players(current)]
    squads = [r for r in squads if r["kickoff"] is not None and r["player_id"] is not None]
    ratings, sides = defaultdict(list), defaultdict(list)
    for r in squads:
        sides[r["match_id"], r["side"]].append(r)
        if r["rating"] is not None:
            ratings[r["player_id"]].append((r["kickoff"], r["match_id"], r["rating"]))
    out = []
    for (match_id, side), rows in sides.items():
        def means(role):
            listed = {r["player_id"] for r in rows if r["role"] == role}
            earlier = [[x for *when, x in ratings[p] if tuple(when) < (rows[0]["kickoff"], match_id)] for p in listed]
            means = [math.fsum(e) / len(e) for e in earlier if e]
            return len(listed), len(means), math.fsum(means) / len(means) if means else None
        starters, rated, rating = means("starter")
        absent, _, absent_rating = means("unavailable")
        if starters:
            out.append({"match_id": match_id, "side": side, "team_id": rows[0]["team_id"], "kickoff": rows[0]["kickoff"], "starters": starters,
                        "rated_starters": rated, "lineup_rating": rating, "absent": absent, "absent_rating": absent_rating})
    return out


def player_on_pitch_record(current):
    goals, cards, stints = defaultdict(list), {}, set()
    for g in fact_goals(current):
        if g["minute"] is not None:
            goals[g["match_id"]].append((min(g["minute"], 90), g["side"]))
    for match_id, r in current.items():
        events = obj(get(r["doc"], "header", "events"))
        for event in [obj(e) for field in ("homeTeamRedCards", "awayTeamRedCards") for es in obj(events.get(field)).values() for e in arr(es)]:
            key, minute = (match_id, as_long(event.get("playerId"))), as_int(event.get("time"))
            if minute is not None:
                cards[key] = min(cards.get(key, 90), minute)
    for r in dim_players(current):
        doc = current[r["match_id"]]["doc"]
        if status_of(doc) == "finished" and r["player_id"] is not None:
            season, card = as_text(get(doc, "general", "parentLeagueSeason")), cards.get((r["match_id"], r["player_id"]), 90)
            if r["role"] == "starter":
                out = 90 if r["sub_out_time"] is None else r["sub_out_time"]
                stints.add((r["player_id"], season, r["match_id"], r["side"], 0, min(90, out, card)))
            elif r["role"] == "sub" and r["sub_in_time"] is not None:
                stints.add((r["player_id"], season, r["match_id"], r["side"], min(90, r["sub_in_time"]), min(90, card)))
    totals = defaultdict(lambda: [set(), 0, 0, 0])
    for player, season, match_id, side, start, end in stints:
        total = totals[player, season]
        total[0].add(match_id)
        total[1] += max(0, end - start)
        for minute, scored in goals[match_id]:
            if start < minute <= end:
                total[2 if scored == side else 3] += 1
    return [{"player_id": p, "season": s, "matches": len(m), "minutes": n, "goals_for": f, "goals_against": a, "goal_difference": f - a}
            for (p, s), (m, n, f, a) in totals.items()]


def document_field_catalog(current):
    keyed = re.compile(r"header\.events\.(home|away)Team(Goals|RedCards)|content\.playerStats(\.\*\.stats\[\]\.stats)?")
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    seen = defaultdict(lambda: [set(), 0])

    def visit(match_id, path, value):
        if path is not None:
            seen[path, names[type(value)]][0].add(match_id)
            seen[path, names[type(value)]][1] += 1
        if isinstance(value, dict):
            for key, inner in value.items():
                key = "*" if keyed.fullmatch(path or "") else key
                visit(match_id, key if path is None else f"{path}.{key}", inner)
        elif isinstance(value, list):
            for inner in value:
                visit(match_id, f"{path}[]", inner)

    for match_id, r in current.items():
        visit(match_id, None, r["doc"])
    out = []
    for (path, kind), (matches, n) in seen.items():
        moments = [m for m in (as_ts(get(current[i]["doc"], "general", "matchTimeUTCDate")) for i in matches) if m is not None]
        out.append({"path": path, "value_type": kind, "documents": len(matches), "occurrences": n,
                    "first_kickoff": min(moments, default=None), "last_kickoff": max(moments, default=None)})
    return out


def quarantine_triage(docs, payloads):
    good, played = set(current_documents(docs)), {f["fixture_id"] for f in league_fixtures(payloads) if f["finished"]}
    found = defaultdict(list)
    for source_file, loaded_at, status, match_id, in_path in parse_status_rows(docs):
        if status != "ok" or match_id is None:
            found[source_file, "no_match_id" if status == "ok" else status].append((loaded_at, in_path))
    return [{"source_file": f, "reason": reason, "path_match_id": rows[0][1], "landings": len(rows), "first_loaded_at": min(rows)[0],
             "last_loaded_at": max(rows)[0], "action": "none" if rows[0][1] in good else "refetch" if rows[0][1] in played else "inspect"}
            for (f, reason), rows in found.items()]


def league_season_summary(current):
    groups = defaultdict(list)
    for match_id, r in current.items():
        m = fact_match(match_id, r["doc"])
        if m["match_status"] == "finished" and None not in (m["home_score"], m["away_score"]):
            groups[m["league_id"], as_text(get(r["doc"], "general", "parentLeagueSeason"))].append((m["home_score"], m["away_score"]))
    return [{"league_id": league, "season": season, "matches": len(s), "goals_per_match": sum(map(sum, s)) / len(s),
             "home_win_share": sum(h > a for h, a in s) / len(s), "draw_share": sum(h == a for h, a in s) / len(s)}
            for (league, season), s in groups.items()]


def referee_cards(current):
    context = {r["match_id"]: r["referee_name"] for r in match_context(current)}
    totals = defaultdict(lambda: [0, 0, 0])
    for match_id, r in current.items():
        name, events = context.get(match_id), obj(get(r["doc"], "header", "events"))
        if name is not None and status_of(r["doc"]) in ("finished", "started"):
            timeline = arr(get(r["doc"], "content", "matchFacts", "events", "events"))
            totals[name][0] += 1
            totals[name][1] += sum(obj(e).get("type") == "Card" and obj(e).get("card") == "Yellow" for e in timeline)
            totals[name][2] += sum(len(arr(v)) for f in ("homeTeamRedCards", "awayTeamRedCards") for v in obj(events.get(f)).values())
    return [{"referee_name": n, "matches": m, "yellow_cards": y, "red_cards": r, "yellow_per_match": y / m, "red_per_match": r / m}
            for n, (m, y, r) in totals.items()]


def player_match_xg(current):
    entries, shots = defaultdict(list), defaultdict(list)
    last = lambda v: (v is None, v if v is not None else 0)
    for p in dim_players(current):
        if p["player_id"] is not None:
            role = ["starter", "sub", "unavailable"].index(p["role"])
            rating = (p["rating"] is None, -(p["rating"] or 0))
            entries[p["match_id"], p["player_id"]].append(((role, rating, last(p["team_id"]), (p["player_name"] is None, p["player_name"] or "")), p))
    for s in fact_shots(current):
        if s["player_id"] is not None and s["is_own_goal"] is not True:
            shots[s["match_id"], s["player_id"]].append(s)
    out = []
    for key in entries.keys() | shots.keys():
        p = min(entries[key], key=lambda e: e[0])[1] if entries[key] else {}
        own = shots[key]
        teams = [s["team_id"] for s in own if s["team_id"] is not None]
        out.append({"match_id": key[0], "player_id": key[1], "team_id": p["team_id"] if p else min(teams, default=None),
                    "player_name": p.get("player_name"), "role": p.get("role"), "rating": p.get("rating"), "shots": len(own),
                    "on_target": sum(s["is_on_target"] is True for s in own), "goals": sum(s["event_type"] == "Goal" for s in own),
                    "xg": math.fsum(s["expected_goals"] or 0 for s in own), "xgot": math.fsum(s["expected_goals_on_target"] or 0 for s in own)})
    return out
