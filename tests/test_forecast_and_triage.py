"""Forecasts, quarantined files and match reports, against plain Python."""

import math
import os
from collections import defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F

from matchlake import jobs
from tests import brute_force as bf
from tests.helpers import assert_same


def test_reports_equal_plain_python(spark, tables_dir):
    docs = bf.read(tables_dir, "match_documents")
    current = bf.current_documents(docs)
    assert_same(jobs.quarantine_triage(spark, tables_dir), bf.quarantine_triage(docs, bf.read(tables_dir, "fixture_payloads")),
                ["source_file", "reason", "path_match_id", "landings", "first_loaded_at", "last_loaded_at", "action"])
    assert_same(jobs.league_season_summary(spark, tables_dir), bf.league_season_summary(current),
                ["league_id", "season", "matches", "goals_per_match", "home_win_share", "draw_share"])
    assert_same(jobs.referee_cards(spark, tables_dir), bf.referee_cards(current),
                ["referee_name", "matches", "yellow_cards", "red_cards", "yellow_per_match", "red_per_match"])
    assert_same(jobs.player_match_xg(spark, tables_dir), bf.player_match_xg(current),
                ["match_id", "player_id", "team_id", "player_name", "role", "rating", "shots", "on_target", "goals", "xg", "xgot"])


def test_forecast_of_an_earlier_time(spark):
    root, now = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), datetime(2023, 7, 1, tzinfo=timezone.utc)
    results = bf.team_match_results(bf.current_documents(bf.read(root, "match_documents")))
    known = defaultdict(list)
    for r in results:
        if r["kickoff"].timestamp() < now.timestamp():
            known[r["team_id"]].append((r["kickoff"], r["match_id"], r["points"]))
    want = []
    for f in bf.league_fixtures(bf.read(root, "fixture_payloads")):
        if not f["cancelled"] and f["kickoff"] is not None and f["kickoff"].timestamp() >= now.timestamp():
            row = {"fixture_id": f["fixture_id"], "kickoff": f["kickoff"]}
            for side in ("home", "away"):
                own = sorted(known[f[f"{side}_team_id"]])
                points = [p for *_, p in own[-5:]]
                row |= {f"{side}_team_id": f[f"{side}_team_id"], f"{side}_matches": len({m for _, m, _ in own}),
                        f"{side}_form_points": sum(points) / len(points) if own else None,
                        f"{side}_rest_days": (f["kickoff"].date() - own[-1][0].date()).days if own else None}
            want.append(row)
    got = jobs.fixture_forecast(spark, root, "2023-07-01").cache()
    assert_same(got, want, list(want[0]))
    assert got.where(F.abs(F.col("p_home_win") + F.col("p_draw") + F.col("p_away_win") - 1) > 1e-6).count() == 0

    outcome = {r["match_id"]: {"win": "p_home_win", "draw": "p_draw", "loss": "p_away_win"}[r["result"]] for r in results if r["is_home"]}
    before = {m for rows in known.values() for _, m, _ in rows}
    share = lambda name: sum(outcome[m] == name for m in before) / len(before)
    played = [(row[outcome[row.fixture_id]], share(outcome[row.fixture_id])) for row in got.collect() if row.fixture_id in outcome]
    assert len(played) >= 100
    forecast, usual = (-sum(math.log(p[side]) for p in played) / len(played) for side in (0, 1))
    assert forecast <= usual + 0.05


def test_without_earlier_matches_all_outcomes_are_alike(spark):
    got = jobs.fixture_forecast(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "2000-01-01")
    assert got.count() and got.where("abs(p_draw - 1e0 / 3) > 1e-9 or home_matches > 0 or predicted <> 'home_win'").count() == 0
