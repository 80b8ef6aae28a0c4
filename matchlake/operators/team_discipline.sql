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
card_maps AS (
    SELECT match_id, 'home' AS side, from_json(json_extract(j, '$.header.events.homeTeamRedCards'), '"MAP(VARCHAR, JSON)"') AS m
    FROM cur WHERE json_type(j, '$.header.events.homeTeamRedCards') = 'OBJECT'
    UNION ALL
    SELECT match_id, 'away', from_json(json_extract(j, '$.header.events.awayTeamRedCards'), '"MAP(VARCHAR, JSON)"')
    FROM cur WHERE json_type(j, '$.header.events.awayTeamRedCards') = 'OBJECT'
),
card_lists AS (SELECT match_id, side, unnest(map_entries(m)) AS e FROM card_maps),
cards AS (
    SELECT match_id, side, e.key AS player_key, unnest(from_json(e.value, '["JSON"]')) AS c
    FROM card_lists WHERE json_type(e.value) = 'ARRAY'
),
red_counts AS (
    SELECT match_id, count(*) FILTER (WHERE side = 'home') AS home_red, count(*) FILTER (WHERE side = 'away') AS away_red
    FROM cards GROUP BY match_id
),
timeline AS (
    SELECT match_id, unnest(from_json(json_extract(j, '$.content.matchFacts.events.events'), '["JSON"]')) AS e
    FROM cur WHERE json_type(j, '$.content.matchFacts.events.events') = 'ARRAY'
),
yellows AS (
    SELECT match_id, count(*) FILTER (WHERE CASE WHEN json_type(e, '$.isHome') = 'BOOLEAN' THEN (e->>'$.isHome') = 'true' END) AS home_yellow,
           count(*) FILTER (WHERE NOT CASE WHEN json_type(e, '$.isHome') = 'BOOLEAN' THEN (e->>'$.isHome') = 'true' END) AS away_yellow
    FROM timeline WHERE e->>'$.type' = 'Card' AND e->>'$.card' = 'Yellow' GROUP BY match_id
),
sides AS (
    SELECT CASE WHEN json_type(j, '$.general.homeTeam.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.homeTeam.id' AS INTEGER) WHEN json_type(j, '$.general.homeTeam.id') = 'VARCHAR' AND regexp_full_match(j->>'$.general.homeTeam.id', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.homeTeam.id' AS INTEGER) END AS team_id, j->>'$.general.parentLeagueSeason' AS season,
           coalesce(y.home_yellow, 0) AS yellow, coalesce(r.home_red, 0) AS red
    FROM cur c LEFT JOIN yellows y USING (match_id) LEFT JOIN red_counts r USING (match_id)
    UNION ALL
    SELECT CASE WHEN json_type(j, '$.general.awayTeam.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.awayTeam.id' AS INTEGER) WHEN json_type(j, '$.general.awayTeam.id') = 'VARCHAR' AND regexp_full_match(j->>'$.general.awayTeam.id', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.awayTeam.id' AS INTEGER) END, j->>'$.general.parentLeagueSeason', coalesce(y.away_yellow, 0),
           coalesce(r.away_red, 0)
    FROM cur c LEFT JOIN yellows y USING (match_id) LEFT JOIN red_counts r USING (match_id)
)
SELECT team_id, season, count(*) AS matches, CAST(sum(yellow) AS BIGINT) AS yellow_cards,
       CAST(sum(red) AS BIGINT) AS red_cards
FROM sides WHERE team_id IS NOT NULL GROUP BY team_id, season
