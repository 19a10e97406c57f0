"""Readers for the order exports, the ledger and the report folder listing."""
