-- The distinct puts to profile cells, with their value read as a number and as a time.
SELECT DISTINCT put_id, card_id, qualifier, cell_value, written_at,
       try_cast(regexp_extract(cell_value, '^[+-]?\d+$') AS INT) AS number,
       CASE WHEN regexp_full_match(cell_value, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND cell_value[7:10] <> '0000'
            THEN try_strptime(cell_value, '%d-%m-%Y %H:%M:%S') END AS moment
FROM lookup_puts
WHERE (col_family = 'cf1' AND qualifier IN ('score', 'ucl'))
   OR (col_family = 'cf2' AND qualifier IN ('postcode', 'transactiondt'))
