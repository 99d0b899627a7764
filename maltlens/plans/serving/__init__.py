"""Queries served from a published serving table or a saved model."""
