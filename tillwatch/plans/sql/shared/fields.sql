-- The top-level keys of each JSON object, each with its last value.
SELECT seq, key, type, value ->> '$' AS text
FROM @objects, json_each(CASE WHEN json_valid(doc) THEN doc END)
QUALIFY row_number() OVER (PARTITION BY seq, key ORDER BY id DESC) = 1
