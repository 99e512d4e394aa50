"""Catalog operators, implemented as DataFrame transformations."""
