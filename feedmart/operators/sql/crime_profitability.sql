WITH done AS (SELECT * FROM crime_slots WHERE status IN ('Successful', 'Failure')),
prices AS (SELECT id AS item, coalesce(max(value_market_price), 0) AS price FROM item_catalog GROUP BY id),
crimes AS (SELECT faction_id, name, difficulty, id, max(coalesce(rewards_money, 0)) AS money FROM done GROUP BY ALL),
rewards AS (
  SELECT faction_id, name, difficulty, id, sum(q * price) AS worth
  FROM (SELECT DISTINCT faction_id, name, difficulty, id, rewards_items_id AS item, rewards_items_quantity AS q FROM done) JOIN prices USING (item)
  WHERE q IS NOT NULL GROUP BY ALL),
used AS (
  SELECT faction_id, name, difficulty, id, sum(price) AS cost
  FROM (SELECT DISTINCT faction_id, name, difficulty, id, slots_position, slots_user_id, slots_item_requirement_id AS item,
               slots_success_chance, slots_crime_pass_rate
        FROM done WHERE slots_item_requirement_is_reusable IS NOT TRUE) JOIN prices USING (item)
  GROUP BY faction_id, name, difficulty, id)
SELECT c.faction_id, c.name, c.difficulty, count(*) AS crimes, avg(money + coalesce(worth, 0)) AS avg_income,
       avg(coalesce(cost, 0)) AS avg_item_cost, avg(money + coalesce(worth, 0)) - avg(coalesce(cost, 0)) AS avg_profit
FROM crimes c
LEFT JOIN rewards r ON (r.faction_id, r.name, r.id) = (c.faction_id, c.name, c.id) AND r.difficulty = c.difficulty
LEFT JOIN used u ON (u.faction_id, u.name, u.id) = (c.faction_id, c.name, c.id) AND u.difficulty = c.difficulty
GROUP BY c.faction_id, c.name, c.difficulty
