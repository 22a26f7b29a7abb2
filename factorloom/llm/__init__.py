"""Prepare language model training data from crawled pages and documents.

Each module contains either one DataFrame transformation or a shared helper. ``jobs`` applies the
transformations to the tables in a data directory.
"""
