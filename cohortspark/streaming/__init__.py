"""Structured Streaming jobs that keep tables up to date as sheets and readings arrive.

Corrections can arrive months late and must still be applied, so no job uses a watermark to drop late data.
Results are independent of batch size, arrival order and restarts.
"""
