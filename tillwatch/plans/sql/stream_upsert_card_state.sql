WITH judged AS @live_verdicts SELECT * FROM @cards_after
