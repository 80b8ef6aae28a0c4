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
periods AS (
    SELECT match_id, TRY_CAST(j->>'$.general.matchTimeUTCDate' AS TIMESTAMPTZ) AS kickoff,
           unnest(map_values(from_json(json_extract(j, '$.content.stats.Periods'), '"MAP(VARCHAR, JSON)"'))) AS per
    FROM cur WHERE json_type(j, '$.content.stats.Periods') = 'OBJECT'
),
cats AS (
    SELECT match_id, kickoff, unnest(from_json(json_extract(per, '$.stats'), '["JSON"]')) AS c
    FROM periods WHERE json_type(per, '$.stats') = 'ARRAY'
),
items AS (
    SELECT match_id, kickoff, unnest(from_json(json_extract(c, '$.stats'), '["JSON"]')) AS i
    FROM cats WHERE json_type(c, '$.stats') = 'ARRAY'
),
typed AS (
    SELECT match_id, kickoff, i->>'$.key' AS stat_key,
           CASE WHEN json_type(i, '$.stats') = 'ARRAY' THEN from_json(json_extract(i, '$.stats'), '["JSON"]') END AS vals
    FROM items WHERE (i->>'$.type') IS DISTINCT FROM 'title' AND (i->>'$.key') IS NOT NULL
),
observed AS (
    SELECT stat_key, count(DISTINCT match_id) AS documents,
           CAST(sum(coalesce(len(list_filter(vals, lambda v: json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE'))), 0)) AS BIGINT) AS number_values,
           CAST(sum(coalesce(len(list_filter(vals, lambda v: json_type(v) = 'VARCHAR')), 0)) AS BIGINT) AS text_values,
           min(kickoff) AS first_kickoff
    FROM typed GROUP BY stat_key
)
SELECT coalesce(o.stat_key, c.stat_key) AS stat_key,
       CASE WHEN o.stat_key IS NOT NULL AND c.stat_key IS NOT NULL THEN 'present'
            WHEN o.stat_key IS NOT NULL THEN 'new' ELSE 'missing' END AS status,
       coalesce(o.documents, 0) AS documents, coalesce(o.number_values, 0) AS number_values,
       coalesce(o.text_values, 0) AS text_values, o.first_kickoff, c.value_kind AS expected_kind
FROM observed o FULL OUTER JOIN stat_catalog c ON o.stat_key = c.stat_key
