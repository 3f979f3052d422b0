"""Readers of the card ledger, the account table and the statement exports, and the report sink."""
