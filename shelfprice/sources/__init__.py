"""Scans and sinks: stored tables, landed feeds and the job work area."""
