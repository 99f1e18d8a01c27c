"""Structured Streaming jobs.

Each job writes numbered micro-batches to a ``BatchTable`` in its output directory and checkpoints
its offsets there. Restarting with the same directory resumes the job with exactly-once semantics.
"""
