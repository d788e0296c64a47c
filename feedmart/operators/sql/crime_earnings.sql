WITH q AS (
  SELECT faction_id, CAST(rewards_payout_paid_at AS DATE) AS payout_date, id AS crime_id, name AS crime_name,
         rewards_money AS m, rewards_payout_type AS t, rewards_payout_percentage AS p
  FROM crime_slots
  WHERE status = 'Successful' AND rewards_payout_paid_at IS NOT NULL AND rewards_money > 0
), s AS (
  SELECT *,
         CASE WHEN t = 'balance' THEN round(CAST(m AS DOUBLE) * (1 - CAST(p AS DOUBLE) / 100)) ELSE 0 END AS fs,
         CASE WHEN t = 'balance' THEN round(CAST(m AS DOUBLE) * (CAST(p AS DOUBLE) / 100)) ELSE CAST(m AS DOUBLE) END AS ps
  FROM q
), g AS (
  SELECT faction_id, payout_date, crime_id, crime_name, CAST(sum(m) AS BIGINT) AS tm, sum(fs) AS fm, sum(ps) AS pm
  FROM s GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY faction_id ORDER BY payout_date, crime_id, crime_name) AS rn FROM g
)
SELECT faction_id, payout_date, crime_id, crime_name,
       CAST(tm AS VARCHAR) AS total_money,
       CAST(CAST(fm AS BIGINT) AS VARCHAR) AS faction_money,
       CAST(CAST(pm AS BIGINT) AS VARCHAR) AS participant_money
FROM r WHERE rn <= 100
