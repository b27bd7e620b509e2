"""Shared test helpers: input builders, reference implementations and comparison utilities."""
