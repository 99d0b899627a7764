"""Serving store jobs: publish records, serve requests and validate recommendation links."""
