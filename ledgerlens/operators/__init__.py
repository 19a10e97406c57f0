"""Lazy DataFrame -> DataFrame steps of a reconciliation run."""
