SELECT seq, arrived_at, arrived_at::DATE AS arrival_date, payload FROM pos_messages
