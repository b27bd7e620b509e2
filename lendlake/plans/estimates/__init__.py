"""Approximate queries with known error bounds, for metrics that otherwise shuffle every loan."""
