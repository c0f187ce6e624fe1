"""Skew-resistant ordering, join and fan-out operations that stay distributed when one key dominates."""
