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
homes AS (SELECT CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium') = 'OBJECT' THEN j->>'$.content.matchFacts.infoBox.Stadium.name' ELSE j->>'$.content.matchFacts.infoBox.Stadium' END AS stadium_name,
           coalesce(j->>'$.seo.eventJSONLD.location.address.addressLocality',
                    CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium') = 'OBJECT' THEN j->>'$.content.matchFacts.infoBox.Stadium.city' END) AS stadium_city,
           CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance') = 'OBJECT' THEN CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance.number') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance.number' AS INTEGER) WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance.number') = 'VARCHAR' AND regexp_full_match(j->>'$.content.matchFacts.infoBox.Attendance.number', '-?[0-9]+') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance.number' AS INTEGER) END ELSE CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance' AS INTEGER) WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance') = 'VARCHAR' AND regexp_full_match(j->>'$.content.matchFacts.infoBox.Attendance', '-?[0-9]+') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance' AS INTEGER) END END AS stadium_capacity,
           coalesce(CASE WHEN json_type(j, '$.seo.eventJSONLD.location.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.seo.eventJSONLD.location.latitude' AS DOUBLE) WHEN json_type(j, '$.seo.eventJSONLD.location.latitude') = 'VARCHAR' THEN TRY_CAST(j->>'$.seo.eventJSONLD.location.latitude' AS DOUBLE) END, CASE WHEN json_type(j, '$.seo.eventJSONLD.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.seo.eventJSONLD.latitude' AS DOUBLE) WHEN json_type(j, '$.seo.eventJSONLD.latitude') = 'VARCHAR' THEN TRY_CAST(j->>'$.seo.eventJSONLD.latitude' AS DOUBLE) END,
                    CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium') = 'OBJECT' THEN CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Stadium.lat' AS DOUBLE) WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium.lat') = 'VARCHAR' THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Stadium.lat' AS DOUBLE) END END) AS stadium_lat,
           coalesce(CASE WHEN json_type(j, '$.seo.eventJSONLD.location.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.seo.eventJSONLD.location.longitude' AS DOUBLE) WHEN json_type(j, '$.seo.eventJSONLD.location.longitude') = 'VARCHAR' THEN TRY_CAST(j->>'$.seo.eventJSONLD.location.longitude' AS DOUBLE) END, CASE WHEN json_type(j, '$.seo.eventJSONLD.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.seo.eventJSONLD.longitude' AS DOUBLE) WHEN json_type(j, '$.seo.eventJSONLD.longitude') = 'VARCHAR' THEN TRY_CAST(j->>'$.seo.eventJSONLD.longitude' AS DOUBLE) END,
                    CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium') = 'OBJECT' THEN CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium.long') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Stadium.long' AS DOUBLE) WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium.long') = 'VARCHAR' THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Stadium.long' AS DOUBLE) END END) AS stadium_lon FROM cur)
SELECT regexp_replace(stadium_name, '^\s+|\s+$', '', 'g') AS stadium_name, count(*) AS matches,
       avg(stadium_capacity) AS avg_attendance, max(stadium_capacity) AS max_attendance
FROM homes WHERE stadium_name IS NOT NULL AND stadium_capacity IS NOT NULL GROUP BY 1
