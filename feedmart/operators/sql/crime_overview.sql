-- Each crime's rows joined to its own reward rows, as plainly as it can be said.
WITH r AS (
  SELECT faction_id, name, id, difficulty, rewards_respect, rewards_money, planning_at, ready_at FROM crime_slots
), mx AS (
  SELECT faction_id, name, id, max(rewards_respect) AS rr, max(rewards_money) AS mm, count(*) AS n,
         max(difficulty) AS difficulty
  FROM r GROUP BY ALL
), rw AS (
  SELECT faction_id, name, id FROM r WHERE rewards_respect IS NOT NULL OR rewards_money IS NOT NULL
), j AS (
  SELECT r.faction_id, r.name, x.rr, x.mm,
         trunc((epoch_us(r.ready_at) - epoch_us(r.planning_at)) / 3600000000.0) AS h
  FROM r JOIN mx x ON x.faction_id = r.faction_id AND x.name = r.name AND x.id = r.id
  LEFT JOIN rw ON rw.faction_id = r.faction_id AND rw.name = r.name AND rw.id = r.id
), g AS (
  SELECT faction_id, name, avg(rr) AS ar, avg(mm) AS am, avg(h) AS ah FROM j GROUP BY ALL
), p AS (
  SELECT faction_id, name, max(n) AS positions, arg_max(difficulty, id) AS difficulty FROM mx GROUP BY ALL
)
SELECT p.faction_id, p.difficulty, p.name, round(g.ar) AS avg_respect, round(g.ah / 24) AS days,
       p.positions, round(g.am) AS avg_reward,
       round(round(g.am) / nullif(p.positions, 0)) AS pay_per_position,
       round(round(g.am) / nullif(p.positions, 0) / nullif(round(g.ah / 24), 0)) AS pay_per_position_per_day
FROM p JOIN g ON g.faction_id = p.faction_id AND g.name = p.name
