SELECT DISTINCT * FROM faction_profiles
