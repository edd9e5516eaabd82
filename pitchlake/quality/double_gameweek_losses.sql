-- Player gameweeks whose newest fetch holds two or more fixtures.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY player_id, gameweek_id ORDER BY ingestion_at DESC NULLS FIRST) AS r
    FROM history_elements_all
),
winners AS (SELECT * FROM ranked WHERE r = 1),
per_fixture AS (
    SELECT player_id, gameweek_id, fixture_id,
           arg_max(total_points, struct_pack(k := kickoff_at, b := bonus, p := total_points)) AS points,
           max(kickoff_at) AS kickoff_at
    FROM winners
    GROUP BY player_id, gameweek_id, fixture_id
),
kept AS (
    SELECT player_id, gameweek_id, count(fixture_id) AS fixtures,
           arg_max(fixture_id, struct_pack(k := kickoff_at, f := fixture_id)) AS kept_fixture_id
    FROM per_fixture
    GROUP BY player_id, gameweek_id
    HAVING count(fixture_id) >= 2
)
SELECT k.player_id, k.gameweek_id, k.fixtures, k.kept_fixture_id,
       (SELECT sum(p.points) FROM per_fixture p
        WHERE p.player_id = k.player_id AND p.gameweek_id = k.gameweek_id
          AND p.fixture_id IS DISTINCT FROM k.kept_fixture_id) AS dropped_points
FROM kept k
