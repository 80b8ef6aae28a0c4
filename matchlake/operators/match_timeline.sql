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
lists AS (
    SELECT match_id, from_json(json_extract(j, '$.content.matchFacts.events.events'), '["JSON"]') AS l
    FROM cur WHERE json_type(j, '$.content.matchFacts.events.events') = 'ARRAY'
),
events AS (
    SELECT match_id, unnest(generate_series(0, len(l) - 1)) AS seq, unnest(l) AS e FROM lists WHERE len(l) > 0
)
SELECT match_id, CAST(seq AS INTEGER) AS seq, e->>'$.type' AS event_type, CASE WHEN json_type(e, '$.time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e->>'$.time' AS INTEGER) WHEN json_type(e, '$.time') = 'VARCHAR' AND regexp_full_match(e->>'$.time', '-?[0-9]+') THEN TRY_CAST(e->>'$.time' AS INTEGER) END AS minute,
       CASE WHEN json_type(e, '$.overloadTime') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e->>'$.overloadTime' AS INTEGER) WHEN json_type(e, '$.overloadTime') = 'VARCHAR' AND regexp_full_match(e->>'$.overloadTime', '-?[0-9]+') THEN TRY_CAST(e->>'$.overloadTime' AS INTEGER) END AS overload_minute, CASE WHEN json_type(e, '$.isHome') = 'BOOLEAN' THEN (e->>'$.isHome') = 'true' END AS is_home,
       CASE WHEN json_type(e, '$.playerId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e->>'$.playerId' AS BIGINT) WHEN json_type(e, '$.playerId') = 'VARCHAR' AND regexp_full_match(e->>'$.playerId', '-?[0-9]+') THEN TRY_CAST(e->>'$.playerId' AS BIGINT) END AS player_id, e->>'$.card' AS card,
       CASE WHEN json_type(e, '$.swap[0].id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e->>'$.swap[0].id' AS BIGINT) WHEN json_type(e, '$.swap[0].id') = 'VARCHAR' AND regexp_full_match(e->>'$.swap[0].id', '-?[0-9]+') THEN TRY_CAST(e->>'$.swap[0].id' AS BIGINT) END AS swap_in_player_id,
       CASE WHEN json_type(e, '$.swap[1].id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e->>'$.swap[1].id' AS BIGINT) WHEN json_type(e, '$.swap[1].id') = 'VARCHAR' AND regexp_full_match(e->>'$.swap[1].id', '-?[0-9]+') THEN TRY_CAST(e->>'$.swap[1].id' AS BIGINT) END AS swap_out_player_id,
       CASE WHEN json_type(e, '$.newScore[0]') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e->>'$.newScore[0]' AS INTEGER) WHEN json_type(e, '$.newScore[0]') = 'VARCHAR' AND regexp_full_match(e->>'$.newScore[0]', '-?[0-9]+') THEN TRY_CAST(e->>'$.newScore[0]' AS INTEGER) END AS home_score_after,
       CASE WHEN json_type(e, '$.newScore[1]') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e->>'$.newScore[1]' AS INTEGER) WHEN json_type(e, '$.newScore[1]') = 'VARCHAR' AND regexp_full_match(e->>'$.newScore[1]', '-?[0-9]+') THEN TRY_CAST(e->>'$.newScore[1]' AS INTEGER) END AS away_score_after
FROM events
