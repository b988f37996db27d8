SELECT card_id, col_family, qualifier, put_id, written_at, cell_value, count(*) OVER cell AS n_versions
FROM (SELECT DISTINCT * FROM lookup_puts)
WINDOW cell AS (PARTITION BY card_id, col_family, qualifier)
QUALIFY row_number() OVER (cell ORDER BY written_at DESC, put_id DESC) = 1
