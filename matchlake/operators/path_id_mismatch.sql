WITH p AS (
    SELECT source_file, loaded_at, CASE WHEN json_valid(body) THEN body END AS j FROM match_documents
),
ok AS (
    SELECT source_file, loaded_at, TRY_CAST(regexp_extract(source_file, '([0-9]+)\.json$', 1) AS BIGINT) AS path_match_id,
           CASE WHEN json_type(j, '$.general.matchId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) WHEN json_type(j, '$.general.matchId') = 'VARCHAR' AND regexp_full_match(j->>'$.general.matchId', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) END AS match_id
    FROM p WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.general') = 'OBJECT'
)
SELECT source_file, loaded_at, path_match_id, match_id FROM ok
WHERE path_match_id IS NULL OR match_id IS NULL OR path_match_id <> match_id
