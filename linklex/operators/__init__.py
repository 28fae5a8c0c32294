"""Reusable DataFrame transformations, designed to be chained with ``DataFrame.transform``."""
