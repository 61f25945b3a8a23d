"""Skew-tolerant DataFrame transformations that never require a key's rows to fit in one task."""
