"""Incremental jobs: streaming ingestion, streaming upserts and refreshes.

All of them run as Structured Streaming queries with a checkpoint and an
``availableNow`` trigger: each run processes whatever arrived since the
last run and then stops, and a run with nothing new changes nothing.
"""
