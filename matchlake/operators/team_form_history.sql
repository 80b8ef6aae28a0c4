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
    SELECT match_id, 'home' AS team_side, from_json(json_extract(j, '$.content.matchFacts.teamForm[0]'), '["JSON"]') AS l
    FROM cur WHERE json_type(j, '$.content.matchFacts.teamForm[0]') = 'ARRAY'
    UNION ALL
    SELECT match_id, 'away', from_json(json_extract(j, '$.content.matchFacts.teamForm[1]'), '["JSON"]')
    FROM cur WHERE json_type(j, '$.content.matchFacts.teamForm[1]') = 'ARRAY'
),
entries AS (
    SELECT match_id, team_side, unnest(generate_series(0, len(l) - 1)) AS form_seq, unnest(l) AS f
    FROM lists WHERE len(l) > 0
)
SELECT match_id, team_side, CAST(form_seq AS INTEGER) AS form_seq, CASE WHEN json_type(f, '$.result') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(f->>'$.result' AS INTEGER) WHEN json_type(f, '$.result') = 'VARCHAR' AND regexp_full_match(f->>'$.result', '-?[0-9]+') THEN TRY_CAST(f->>'$.result' AS INTEGER) END AS result,
       f->>'$.resultString' AS result_string, f->>'$.score' AS score, TRY_CAST(f->>'$.date.utcTime' AS TIMESTAMPTZ) AS form_time,
       CASE WHEN json_type(f, '$.home.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(f->>'$.home.id' AS BIGINT) WHEN json_type(f, '$.home.id') = 'VARCHAR' AND regexp_full_match(f->>'$.home.id', '-?[0-9]+') THEN TRY_CAST(f->>'$.home.id' AS BIGINT) END AS form_home_team_id, CASE WHEN json_type(f, '$.away.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(f->>'$.away.id' AS BIGINT) WHEN json_type(f, '$.away.id') = 'VARCHAR' AND regexp_full_match(f->>'$.away.id', '-?[0-9]+') THEN TRY_CAST(f->>'$.away.id' AS BIGINT) END AS form_away_team_id
FROM entries
