"""Batch jobs. Each commits its tables to a store atomically, so it is safe to rerun."""
