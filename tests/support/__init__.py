"""Test helpers: small datasets, row comparisons and brute-force reference implementations."""
