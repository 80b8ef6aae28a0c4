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
shots AS (
    SELECT match_id, unnest(from_json(json_extract(j, '$.content.shotmap.shots'), '["JSON"]')) AS s
    FROM cur WHERE json_type(j, '$.content.shotmap.shots') = 'ARRAY'
)
SELECT match_id, CASE WHEN json_type(s, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s->>'$.id' AS BIGINT) WHEN json_type(s, '$.id') = 'VARCHAR' AND regexp_full_match(s->>'$.id', '-?[0-9]+') THEN TRY_CAST(s->>'$.id' AS BIGINT) END AS shot_id, CASE WHEN json_type(s, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s->>'$.teamId' AS INTEGER) WHEN json_type(s, '$.teamId') = 'VARCHAR' AND regexp_full_match(s->>'$.teamId', '-?[0-9]+') THEN TRY_CAST(s->>'$.teamId' AS INTEGER) END AS team_id,
       CASE WHEN json_type(s, '$.playerId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s->>'$.playerId' AS BIGINT) WHEN json_type(s, '$.playerId') = 'VARCHAR' AND regexp_full_match(s->>'$.playerId', '-?[0-9]+') THEN TRY_CAST(s->>'$.playerId' AS BIGINT) END AS player_id, s->>'$.playerName' AS player_name,
       s->>'$.eventType' AS event_type, CASE WHEN json_type(s, '$.min') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s->>'$.min' AS INTEGER) WHEN json_type(s, '$.min') = 'VARCHAR' AND regexp_full_match(s->>'$.min', '-?[0-9]+') THEN TRY_CAST(s->>'$.min' AS INTEGER) END AS minute,
       CASE WHEN json_type(s, '$.minAdded') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s->>'$.minAdded' AS INTEGER) WHEN json_type(s, '$.minAdded') = 'VARCHAR' AND regexp_full_match(s->>'$.minAdded', '-?[0-9]+') THEN TRY_CAST(s->>'$.minAdded' AS INTEGER) END AS minute_added, CASE WHEN json_type(s, '$.x') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(s->>'$.x' AS DOUBLE) WHEN json_type(s, '$.x') = 'VARCHAR' THEN TRY_CAST(s->>'$.x' AS DOUBLE) END AS x, CASE WHEN json_type(s, '$.y') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(s->>'$.y' AS DOUBLE) WHEN json_type(s, '$.y') = 'VARCHAR' THEN TRY_CAST(s->>'$.y' AS DOUBLE) END AS y,
       CASE WHEN json_type(s, '$.expectedGoals') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(s->>'$.expectedGoals' AS DOUBLE) WHEN json_type(s, '$.expectedGoals') = 'VARCHAR' THEN TRY_CAST(s->>'$.expectedGoals' AS DOUBLE) END AS expected_goals,
       CASE WHEN json_type(s, '$.expectedGoalsOnTarget') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(s->>'$.expectedGoalsOnTarget' AS DOUBLE) WHEN json_type(s, '$.expectedGoalsOnTarget') = 'VARCHAR' THEN TRY_CAST(s->>'$.expectedGoalsOnTarget' AS DOUBLE) END AS expected_goals_on_target,
       CASE WHEN json_type(s, '$.isOnTarget') = 'BOOLEAN' THEN (s->>'$.isOnTarget') = 'true' END AS is_on_target, CASE WHEN json_type(s, '$.isBlocked') = 'BOOLEAN' THEN (s->>'$.isBlocked') = 'true' END AS is_blocked,
       CASE WHEN json_type(s, '$.isOwnGoal') = 'BOOLEAN' THEN (s->>'$.isOwnGoal') = 'true' END AS is_own_goal, s->>'$.shotType' AS shot_type,
       s->>'$.situation' AS situation, s->>'$.period' AS period
FROM shots
