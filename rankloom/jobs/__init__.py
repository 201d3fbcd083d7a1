"""Batch jobs that publish their results to a ``TableStore``. Each job is safe to interrupt and rerun."""
