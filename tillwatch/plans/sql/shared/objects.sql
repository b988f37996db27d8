-- The payloads that are one JSON object, rewritten token by token without the leading zeros of integers.
-- DuckDB's parser forgives NaN and trailing commas, so the tokens are checked as well.
SELECT seq, doc
FROM (
    SELECT seq, payload, tokens,
           array_to_string([regexp_replace(t, '^(-?)0+(\d+)$', '\1\2') FOR t IN tokens], '') AS doc,
           array_to_string([t[1] FOR t IN tokens], '') AS outline
    FROM (
        SELECT seq, payload,
               regexp_extract_all(payload, '"(?:[^"\\]|\\.)*"|true|false|null|[-+.\deE]+|[{}\[\]:, \t\r\n]') AS tokens
        FROM pos_messages
    )
)
WHERE array_to_string(tokens, '') = payload
  AND regexp_matches(outline, '^\s*\{')
  AND NOT regexp_matches(outline, ',\s*[}\]]')
  AND json_valid(doc)
