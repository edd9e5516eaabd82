-- Row counts and declared column counts of the five raw sources.
SELECT 'fixtures' AS source_name, count(*) AS rows, 8 AS columns FROM fixtures
UNION ALL SELECT 'gameweeks', count(*), 13 FROM gameweeks
UNION ALL SELECT 'players', count(*), 20 FROM players
UNION ALL SELECT 'teams', count(*), 14 FROM teams
UNION ALL SELECT 'raw_element_summary', count(*), 5 FROM raw_element_summary
