WITH eligible AS (
    SELECT source_file, loaded_at, body,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.general') = 'OBJECT'
                THEN CASE WHEN json_type(j, '$.general.matchId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) WHEN json_type(j, '$.general.matchId') = 'VARCHAR' AND regexp_full_match(j->>'$.general.matchId', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) END END AS match_id
    FROM (SELECT source_file, loaded_at, body, CASE WHEN json_valid(body) THEN body END AS j
          FROM match_documents)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_id
                                 ORDER BY loaded_at DESC, source_file DESC, body DESC) AS rn,
           count(*) OVER (PARTITION BY match_id) AS n_rows
    FROM eligible WHERE match_id IS NOT NULL
),
file_counts AS (
    SELECT match_id, count(DISTINCT source_file) AS n_files FROM eligible WHERE match_id IS NOT NULL GROUP BY match_id
),
cur AS (
    SELECT r.match_id, r.source_file, r.loaded_at, r.body, r.n_rows, f.n_files, r.body AS j
    FROM ranked r JOIN file_counts f USING (match_id) WHERE r.rn = 1
),
goal_maps AS (
    SELECT match_id, j, 'home' AS side, from_json(json_extract(j, '$.header.events.homeTeamGoals'), '"MAP(VARCHAR, JSON)"') AS m
    FROM cur WHERE json_type(j, '$.header.events.homeTeamGoals') = 'OBJECT'
    UNION ALL
    SELECT match_id, j, 'away', from_json(json_extract(j, '$.header.events.awayTeamGoals'), '"MAP(VARCHAR, JSON)"')
    FROM cur WHERE json_type(j, '$.header.events.awayTeamGoals') = 'OBJECT'
),
goal_lists AS (SELECT match_id, j, side, unnest(map_entries(m)) AS e FROM goal_maps),
goal_events AS (
    SELECT match_id, j, side, e.key AS scorer_key, unnest(from_json(e.value, '["JSON"]')) AS g
    FROM goal_lists WHERE json_type(e.value) = 'ARRAY'
),
goals AS (
    SELECT match_id, CASE WHEN json_type(j, '$.general.leagueId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.leagueId' AS INTEGER) WHEN json_type(j, '$.general.leagueId') = 'VARCHAR' AND regexp_full_match(j->>'$.general.leagueId', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.leagueId' AS INTEGER) END AS league_id,
           j->>'$.general.parentLeagueSeason' AS season,
           CASE WHEN json_type(g, '$.eventId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(g->>'$.eventId' AS BIGINT) WHEN json_type(g, '$.eventId') = 'VARCHAR' AND regexp_full_match(g->>'$.eventId', '-?[0-9]+') THEN TRY_CAST(g->>'$.eventId' AS BIGINT) END AS event_id, side, scorer_key,
           CASE WHEN json_type(g, '$.playerId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(g->>'$.playerId' AS BIGINT) WHEN json_type(g, '$.playerId') = 'VARCHAR' AND regexp_full_match(g->>'$.playerId', '-?[0-9]+') THEN TRY_CAST(g->>'$.playerId' AS BIGINT) END AS player_id, CASE WHEN json_type(g, '$.time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(g->>'$.time' AS INTEGER) WHEN json_type(g, '$.time') = 'VARCHAR' AND regexp_full_match(g->>'$.time', '-?[0-9]+') THEN TRY_CAST(g->>'$.time' AS INTEGER) END AS minute,
           coalesce(json_type(g, '$.ownGoal') = 'BOOLEAN' AND (g->>'$.ownGoal') = 'true', FALSE) AS is_own_goal,
           CASE WHEN json_type(g, '$.newScore[0]') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(g->>'$.newScore[0]' AS INTEGER) WHEN json_type(g, '$.newScore[0]') = 'VARCHAR' AND regexp_full_match(g->>'$.newScore[0]', '-?[0-9]+') THEN TRY_CAST(g->>'$.newScore[0]' AS INTEGER) END AS home_score_after,
           CASE WHEN json_type(g, '$.newScore[1]') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(g->>'$.newScore[1]' AS INTEGER) WHEN json_type(g, '$.newScore[1]') = 'VARCHAR' AND regexp_full_match(g->>'$.newScore[1]', '-?[0-9]+') THEN TRY_CAST(g->>'$.newScore[1]' AS INTEGER) END AS away_score_after,
           CASE WHEN json_type(g, '$.assistPlayerId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(g->>'$.assistPlayerId' AS BIGINT) WHEN json_type(g, '$.assistPlayerId') = 'VARCHAR' AND regexp_full_match(g->>'$.assistPlayerId', '-?[0-9]+') THEN TRY_CAST(g->>'$.assistPlayerId' AS BIGINT) END AS assist_player_id
    FROM goal_events
)
SELECT match_id, event_id, side, scorer_key, player_id, minute, is_own_goal, home_score_after, away_score_after,
       assist_player_id FROM goals
