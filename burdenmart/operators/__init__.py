"""Relational operators of the pipeline, built from DataFrame calls."""
