WITH p AS (
    SELECT source_file, loaded_at, CASE WHEN json_valid(body) THEN body END AS j FROM match_documents
)
SELECT TRY_CAST(regexp_extract(source_file, '([0-9]+)\.json$', 1) AS BIGINT) AS match_id, source_file,
       CASE WHEN json_type(j, '$.general.matchId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) WHEN json_type(j, '$.general.matchId') = 'VARCHAR' AND regexp_full_match(j->>'$.general.matchId', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) END AS general_match_id,
       j->>'$.general.matchName' AS match_name, CASE WHEN json_type(j, '$.general.matchRound') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.matchRound' AS INTEGER) WHEN json_type(j, '$.general.matchRound') = 'VARCHAR' AND regexp_full_match(j->>'$.general.matchRound', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.matchRound' AS INTEGER) END AS match_round,
       j->>'$.general.teamColors.darkMode.home' AS team_color_dark_home,
       j->>'$.general.teamColors.darkMode.away' AS team_color_dark_away,
       j->>'$.general.teamColors.lightMode.home' AS team_color_light_home,
       j->>'$.general.teamColors.lightMode.away' AS team_color_light_away,
       j->>'$.general.teamColors.fontDarkMode.home' AS font_color_dark_home,
       j->>'$.general.teamColors.fontDarkMode.away' AS font_color_dark_away,
       j->>'$.general.teamColors.fontLightMode.home' AS font_color_light_home,
       j->>'$.general.teamColors.fontLightMode.away' AS font_color_light_away,
       CASE WHEN json_type(j, '$.general.leagueId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.leagueId' AS INTEGER) WHEN json_type(j, '$.general.leagueId') = 'VARCHAR' AND regexp_full_match(j->>'$.general.leagueId', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.leagueId' AS INTEGER) END AS league_id, j->>'$.general.leagueName' AS league_name,
       j->>'$.general.leagueRoundName' AS league_round_name,
       CASE WHEN json_type(j, '$.general.parentLeagueId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.parentLeagueId' AS INTEGER) WHEN json_type(j, '$.general.parentLeagueId') = 'VARCHAR' AND regexp_full_match(j->>'$.general.parentLeagueId', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.parentLeagueId' AS INTEGER) END AS parent_league_id, j->>'$.general.countryCode' AS country_code,
       j->>'$.general.homeTeam.name' AS home_team_name, CASE WHEN json_type(j, '$.general.homeTeam.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.homeTeam.id' AS INTEGER) WHEN json_type(j, '$.general.homeTeam.id') = 'VARCHAR' AND regexp_full_match(j->>'$.general.homeTeam.id', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.homeTeam.id' AS INTEGER) END AS home_team_id,
       j->>'$.general.awayTeam.name' AS away_team_name, CASE WHEN json_type(j, '$.general.awayTeam.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.awayTeam.id' AS INTEGER) WHEN json_type(j, '$.general.awayTeam.id') = 'VARCHAR' AND regexp_full_match(j->>'$.general.awayTeam.id', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.awayTeam.id' AS INTEGER) END AS away_team_id,
       j->>'$.general.coverageLevel' AS coverage_level, j->>'$.general.matchTimeUTC' AS match_time_utc,
       TRY_CAST(j->>'$.general.matchTimeUTCDate' AS TIMESTAMPTZ) AS match_time_utc_date,
       CASE WHEN json_type(j, '$.general.started') = 'BOOLEAN' THEN (j->>'$.general.started') = 'true' END AS started,
       CASE WHEN json_type(j, '$.general.finished') = 'BOOLEAN' THEN (j->>'$.general.finished') = 'true' END AS finished,
       loaded_at
FROM p WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.general') IS NOT NULL AND json_type(j, '$.general') <> 'NULL'
