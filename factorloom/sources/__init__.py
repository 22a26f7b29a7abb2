"""Readers and writers for ratings, models and intermediate tables."""
