WITH eligible AS (
    SELECT source_file, loaded_at, body,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.general') = 'OBJECT'
                THEN CASE WHEN json_type(j, '$.general.matchId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) WHEN json_type(j, '$.general.matchId') = 'VARCHAR' AND regexp_full_match(j->>'$.general.matchId', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) END END AS match_id
    FROM (SELECT source_file, loaded_at, body, CASE WHEN json_valid(body) THEN body END AS j
          FROM match_documents)
),
ok AS (SELECT * FROM eligible WHERE match_id IS NOT NULL)
SELECT match_id, count(DISTINCT source_file) AS files,
       list_sort(list_distinct(list(regexp_extract(source_file, '^raw/json/([^/]*)/', 1)))) AS folders,
       count(DISTINCT body) AS bodies,
       arg_max(source_file, struct_pack(a := loaded_at, b := source_file)) AS kept_file
FROM ok GROUP BY match_id HAVING count(DISTINCT source_file) > 1
