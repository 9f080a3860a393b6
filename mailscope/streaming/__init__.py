"""Structured Streaming jobs that incrementally update tables as mail arrives.

Each job takes a streaming DataFrame and an output directory and returns the running query. The
directory holds both the table and the query checkpoint, so a restarted job resumes without losing
or duplicating input. No job uses a watermark, so late data is processed even if it is years late.
"""
