"""Reusable DataFrame transformations for the trade jobs."""
