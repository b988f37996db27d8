-- The last good line of each postcode, with its point on the unit sphere.
SELECT postcode, lat, lon, city, state_name, post_id,
       [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)), sin(radians(lat))] AS point
FROM (
    SELECT line_no, try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS INT) AS postcode,
           try_cast(regexp_extract(f[2], '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS lat,
           try_cast(regexp_extract(f[3], '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS lon,
           f[4] AS city, f[5] AS state_name, f[6] AS post_id
    FROM (SELECT line_no, string_split(line_text, ',') AS f FROM postcode_lines)
    WHERE len(f) >= 6
)
WHERE postcode IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY line_no DESC) = 1
