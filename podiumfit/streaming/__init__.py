"""Structured Streaming jobs.

Each call processes the data that has arrived since the last call with the same output directory, then returns.
Progress is checkpointed in that directory, so a restart neither drops nor duplicates rows.
"""
