"""Batch jobs. Each takes a lake's base path and is safe to rerun after an interruption."""
