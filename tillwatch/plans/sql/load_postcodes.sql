SELECT * EXCLUDE (point) FROM @places
