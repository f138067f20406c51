"""Shared test utilities: synthetic data builders, pure-Python reference implementations, and comparison helpers."""
