"""Incremental gating of landing rows: restartable batch runs and Structured Streaming."""
