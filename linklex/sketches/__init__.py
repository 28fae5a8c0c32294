"""Approximate aggregations using bounded-size sketches that are built per task and merged."""
