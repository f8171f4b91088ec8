"""Structured Streaming jobs: ingest, catalogue refresh, demand alerts, monitoring.

State lives in versioned tables, not in the state store: each micro-batch
reads the latest committed version, writes the next one under its batch id,
and skips a batch id that is already committed, so a replay after a restart
changes nothing.  No watermark drops late rows; the newest version wins.
"""
