"""Iterative fitting of user and item vectors, and the workflows built on it."""
