WITH t AS (SELECT DISTINCT id AS faction_id, server_timestamp FROM faction_profiles),
p AS (SELECT faction_id, server_timestamp AS gap_start, lead(server_timestamp) OVER (PARTITION BY faction_id ORDER BY server_timestamp) AS gap_end FROM t),
h AS (SELECT *, CAST(trunc((epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0) AS BIGINT) AS hours FROM p WHERE gap_end IS NOT NULL)
SELECT faction_id, gap_start, gap_end, hours, CAST(round(hours / 12.0) - 1 AS BIGINT) AS missed
FROM h WHERE epoch_us(gap_end) - epoch_us(gap_start) > 18 * 3600000000
