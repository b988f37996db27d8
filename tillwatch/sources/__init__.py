"""Readers with fixed schemas: tables, the postcode file, file feeds and broker topics."""
