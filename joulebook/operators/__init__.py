"""Reusable DataFrame operators. None requires a full table or an unbounded group to fit in a single task."""
