"""Streaming jobs that incrementally update tables from raw POS rows.

Lines can arrive months late and must never be dropped, so a watermark could never evict state. State is
therefore persisted in the stored tables rather than on the executors. Results are independent of
micro-batch boundaries, row order and restarts.
"""
