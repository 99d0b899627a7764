"""Tables maintained incrementally with Structured Streaming.

Jobs never drop late data unless a lateness horizon is configured. Each job resumes from its
checkpoint without losing or duplicating input.
"""
