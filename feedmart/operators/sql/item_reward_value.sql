WITH r AS (
  SELECT DISTINCT faction_id, id, CAST(date_trunc('month', CAST(executed_at AS DATE)) AS DATE) AS month,
         rewards_items_id AS item_id, rewards_items_quantity AS quantity
  FROM crime_slots
  WHERE status = 'Successful' AND executed_at IS NOT NULL AND rewards_items_id IS NOT NULL
), p AS (
  SELECT id, value_market_price AS market_price FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY value_market_price DESC NULLS LAST, name DESC) AS rn
    FROM item_catalog
  ) WHERE rn = 1
)
SELECT r.faction_id, r.month, count(DISTINCT r.id) AS crimes,
       CAST(coalesce(sum(r.quantity), 0) AS BIGINT) AS items,
       CAST(sum(CASE WHEN p.market_price IS NOT NULL THEN r.quantity * p.market_price END) AS BIGINT) AS value,
       CAST(coalesce(sum(CASE WHEN p.market_price IS NULL THEN r.quantity END), 0) AS BIGINT) AS unpriced_items
FROM r LEFT JOIN p ON p.id = r.item_id
GROUP BY r.faction_id, r.month
