SELECT seq, refusal AS reason, payload FROM @checked WHERE refusal IS NOT NULL
