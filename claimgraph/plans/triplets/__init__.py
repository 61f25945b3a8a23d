"""Cleaning, unifying, validating and exporting triplets, and audits of those steps."""
