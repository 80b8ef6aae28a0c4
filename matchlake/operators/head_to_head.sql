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
    SELECT match_id, from_json(json_extract(j, '$.content.h2h.matches'), '["JSON"]') AS l
    FROM cur WHERE json_type(j, '$.content.h2h.matches') = 'ARRAY'
),
meetings AS (
    SELECT match_id, unnest(generate_series(0, len(l) - 1)) AS seq, unnest(l) AS m FROM lists WHERE len(l) > 0
),
scored AS (
    SELECT *, m->>'$.status.scoreStr' AS score_str,
           regexp_full_match(m->>'$.status.scoreStr', '[0-9]+\s*-\s*[0-9]+') AS ok FROM meetings
)
SELECT match_id, CAST(seq AS INTEGER) AS seq, TRY_CAST(m->>'$.time.utcTime' AS TIMESTAMPTZ) AS meeting_time,
       CASE WHEN json_type(m, '$.home.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(m->>'$.home.id' AS BIGINT) WHEN json_type(m, '$.home.id') = 'VARCHAR' AND regexp_full_match(m->>'$.home.id', '-?[0-9]+') THEN TRY_CAST(m->>'$.home.id' AS BIGINT) END AS home_team_id, CASE WHEN json_type(m, '$.away.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(m->>'$.away.id' AS BIGINT) WHEN json_type(m, '$.away.id') = 'VARCHAR' AND regexp_full_match(m->>'$.away.id', '-?[0-9]+') THEN TRY_CAST(m->>'$.away.id' AS BIGINT) END AS away_team_id,
       score_str,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(score_str, '^([0-9]+)', 1) AS INTEGER) END AS home_goals,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(score_str, '([0-9]+)$', 1) AS INTEGER) END AS away_goals
FROM scored
