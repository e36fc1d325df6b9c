"""Reusable DataFrame transformations that handle data skew and return exact results."""
