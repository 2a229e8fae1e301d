"""Streamed intake of the raw tables and results kept current from it."""
