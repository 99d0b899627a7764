"""Tokenization of review text and per-beer term weighting."""
