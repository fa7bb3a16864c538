"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a lake, and returns a ``DataStreamWriter`` with its sink
and checkpoint configured, so the caller only chooses the trigger. Every job can be stopped at any
point and resumed from its checkpoint without losing or duplicating rows.
"""
