SELECT * EXCLUDE (bad_profile) FROM @flags
