"""Load, merge, export and validate the review store."""
