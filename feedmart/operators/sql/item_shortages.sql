WITH s AS (
  SELECT DISTINCT faction_id, id, slots_position, slots_user_id, slots_item_requirement_id AS item_id
  FROM crime_slots
  WHERE status IN ('Recruiting', 'Planning') AND slots_item_requirement_id IS NOT NULL
    AND slots_item_requirement_is_available = false
), g AS (
  SELECT faction_id, item_id, count(*) AS slots, count(DISTINCT id) AS crimes FROM s GROUP BY ALL
), c AS (
  SELECT id, name, value_market_price FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY value_market_price DESC NULLS LAST, name DESC) AS rn
    FROM item_catalog
  ) WHERE rn = 1
)
SELECT g.faction_id, g.item_id, c.name AS item_name, g.slots, g.crimes, c.value_market_price AS market_price,
       g.slots * c.value_market_price AS est_cost
FROM g LEFT JOIN c ON c.id = g.item_id
