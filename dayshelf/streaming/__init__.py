"""Structured Streaming jobs that process all data added since their checkpoint, then stop.

Exports can arrive weeks late or be resent at any time, so no watermark would be safe. Jobs keep
their state in tables instead of the state store, where it could never be evicted. Every micro-batch
is idempotent, so a restart neither loses nor duplicates rows.
"""
