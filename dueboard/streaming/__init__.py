"""Structured Streaming jobs.

Snapshots can arrive days late and across several batches, so no stream uses a watermark or drops
late rows. Each job stores its checkpoint in its output directory; the two must be kept together.
"""
