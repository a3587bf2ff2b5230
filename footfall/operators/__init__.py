"""Reusable relational steps, each a DataFrame-to-DataFrame function."""
