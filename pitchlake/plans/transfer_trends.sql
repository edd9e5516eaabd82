-- Transfer volume per gameweek and the most transferred-in player.
SELECT gameweek_id, count(*) AS players, sum(transfers_in) AS transfers_in, sum(transfers_out) AS transfers_out,
       arg_max(player_id, struct_pack(t := transfers_in, n := -player_id)) FILTER (WHERE transfers_in IS NOT NULL)
           AS top_player_id,
       max(transfers_in) AS top_transfers_in
FROM stg_player_history
GROUP BY gameweek_id
