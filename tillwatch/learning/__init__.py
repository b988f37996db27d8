"""Models trained on payments: fraud scorecards, additional rules, anomaly scores and card segments."""
