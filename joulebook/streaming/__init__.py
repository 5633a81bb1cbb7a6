"""Streaming jobs that incrementally update tables as new data arrives.

A revision may arrive years after the row it corrects, so no job uses a watermark and late data is never dropped.
"""
