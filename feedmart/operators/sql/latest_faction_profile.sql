SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY server_timestamp DESC, respect DESC, members DESC, name DESC) AS rn
  FROM (SELECT DISTINCT * FROM faction_profiles)
) WHERE rn = 1
