"""Variants of the standard reports that group by id and use more conventional semantics."""
