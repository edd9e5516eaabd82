-- (team, gameweek) pairs with more than one fixture side.
SELECT team_id, gameweek_id, count(*) AS rows
FROM fixture_sides
GROUP BY team_id, gameweek_id
HAVING count(*) > 1
