SELECT *,
       CASE WHEN score = 0 AND ucl = 0 AND last_postcode = 0 THEN 'new'
            WHEN score IS NULL OR ucl IS NULL OR last_postcode IS NULL OR last_ts IS NULL THEN 'damaged'
            ELSE 'complete' END AS profile_kind
FROM @profiles
