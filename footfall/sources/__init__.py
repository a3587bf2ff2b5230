"""Readers for the raw inputs and writers for job tables."""
