SELECT id AS member_id, list_sort(list(DISTINCT faction_id)) AS teams,
       arg_max(faction_id, (server_timestamp, faction_id)) AS latest_team,
       list_sort(list(DISTINCT name)) AS names
FROM faction_members GROUP BY id HAVING count(DISTINCT faction_id) >= 2
