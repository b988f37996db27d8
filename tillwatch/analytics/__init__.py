"""DataFrame transformations that build reports on verdicts, the ledger and the input data."""
