"""Structured Streaming jobs: decoding, windowed counts, leaderboards and sinks.

Window definitions accept batch and streaming DataFrames alike. Sliding
windows are computed from slide-sized panes, so stream state holds one row
per pane and key rather than one per window, and every result table is
written idempotently per micro-batch so a rerun batch replaces its output.
"""
