"""Recommendations for beers, taste queries and reviewers."""
