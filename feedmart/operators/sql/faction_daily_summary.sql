WITH p AS (SELECT DISTINCT id AS faction_id, server_timestamp, respect, members FROM faction_profiles),
pd AS (
  SELECT faction_id, CAST(server_timestamp AS DATE) AS day, count(DISTINCT server_timestamp) AS polls,
         arg_max(respect, (server_timestamp, respect)) AS respect_close,
         arg_max(members, (server_timestamp, respect)) AS members_close,
         arg_min(respect, (server_timestamp, -respect)) AS respect_open
  FROM p GROUP BY ALL
), f AS (SELECT DISTINCT faction_id, server_timestamp, money, points FROM faction_funds),
fd AS (
  SELECT faction_id, CAST(server_timestamp AS DATE) AS day,
         arg_max(money, (server_timestamp, money, points)) AS money_close,
         arg_max(points, (server_timestamp, money, points)) AS points_close
  FROM f GROUP BY ALL
)
SELECT coalesce(pd.faction_id, fd.faction_id) AS faction_id, coalesce(pd.day, fd.day) AS day,
       coalesce(pd.polls, 0) AS polls, pd.respect_close, pd.respect_close - pd.respect_open AS respect_gain,
       pd.members_close, fd.money_close, fd.points_close
FROM pd FULL JOIN fd ON fd.faction_id = pd.faction_id AND fd.day = pd.day
