"""Streaming jobs that incrementally update stored results as deliveries and plans arrive.

Corrections can arrive months late and must not be dropped, so no watermark is safe. To avoid an
unbounded state store, per-key state is persisted in partitioned tables, and each micro-batch
reads only the affected partitions.
"""
