"""Persistent tables that are updated incrementally, with each batch applied exactly once."""
