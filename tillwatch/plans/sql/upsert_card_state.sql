WITH judged AS @verdicts SELECT * FROM @cards_after
