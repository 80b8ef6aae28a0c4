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
players AS (
    SELECT match_id, unnest(map_values(from_json(json_extract(j, '$.content.playerStats'), '"MAP(VARCHAR, JSON)"'))) AS p
    FROM cur WHERE json_type(j, '$.content.playerStats') = 'OBJECT'
),
groups AS (
    SELECT match_id, p, unnest(from_json(json_extract(p, '$.stats'), '["JSON"]')) AS g
    FROM players WHERE json_type(p, '$.stats') = 'ARRAY'
),
entries AS (
    SELECT match_id, p, g, unnest(map_entries(from_json(json_extract(g, '$.stats'), '"MAP(VARCHAR, JSON)"'))) AS e
    FROM groups WHERE json_type(g, '$.stats') = 'OBJECT'
)
SELECT match_id, CASE WHEN json_type(p, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p->>'$.id' AS BIGINT) WHEN json_type(p, '$.id') = 'VARCHAR' AND regexp_full_match(p->>'$.id', '-?[0-9]+') THEN TRY_CAST(p->>'$.id' AS BIGINT) END AS player_id, p->>'$.name' AS player_name,
       CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p->>'$.teamId' AS INTEGER) WHEN json_type(p, '$.teamId') = 'VARCHAR' AND regexp_full_match(p->>'$.teamId', '-?[0-9]+') THEN TRY_CAST(p->>'$.teamId' AS INTEGER) END AS team_id, CASE WHEN json_type(p, '$.isGoalkeeper') = 'BOOLEAN' THEN (p->>'$.isGoalkeeper') = 'true' END AS is_goalkeeper,
       g->>'$.key' AS group_key, g->>'$.title' AS group_title, e.key AS stat_title, e.value->>'$.key' AS stat_key,
       CASE WHEN json_type(e.value, '$.stat.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(e.value->>'$.stat.value' AS DOUBLE) WHEN json_type(e.value, '$.stat.value') = 'VARCHAR' THEN TRY_CAST(e.value->>'$.stat.value' AS DOUBLE) END AS value, CASE WHEN json_type(e.value, '$.stat.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(e.value->>'$.stat.total' AS DOUBLE) WHEN json_type(e.value, '$.stat.total') = 'VARCHAR' THEN TRY_CAST(e.value->>'$.stat.total' AS DOUBLE) END AS total,
       e.value->>'$.stat.type' AS value_type
FROM entries
