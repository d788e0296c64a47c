WITH polls AS (
    SELECT faction_id, 'money' AS metric, server_timestamp AS polled_at, max(money) AS value FROM faction_funds GROUP BY ALL
    UNION ALL SELECT faction_id, 'points', server_timestamp, max(points) FROM faction_funds GROUP BY ALL
    UNION ALL SELECT id, 'respect', server_timestamp, max(respect) FROM faction_profiles GROUP BY ALL
    UNION ALL SELECT id, 'members', server_timestamp, max(members) FROM faction_profiles GROUP BY ALL
), changes AS (
    SELECT faction_id, metric, lag(polled_at) OVER w AS from_at, polled_at AS to_at, lag(value) OVER w AS value_before, value AS value_after
    FROM polls WINDOW w AS (PARTITION BY faction_id, metric ORDER BY polled_at)
), rates AS (
    SELECT *, (value_after - value_before)::DOUBLE * 3600 / ((epoch_us(to_at) - epoch_us(from_at)) / 1e6) AS per_hour
    FROM changes WHERE from_at IS NOT NULL
), centred AS (
    SELECT *, median(per_hour) OVER (PARTITION BY faction_id, metric) AS typical FROM rates
), spreads AS (
    SELECT *, median(abs(per_hour - typical)) OVER (PARTITION BY faction_id, metric) AS spread FROM centred
)
SELECT faction_id, metric, from_at, to_at, value_before, value_after, per_hour, typical,
       CASE WHEN spread > 0 THEN abs(per_hour - typical) / (1.4826::DOUBLE * spread) END AS score
FROM spreads
WHERE CASE WHEN spread > 0 THEN abs(per_hour - typical) / (1.4826::DOUBLE * spread) > 3.5 ELSE per_hour <> typical END
