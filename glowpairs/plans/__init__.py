"""Whole builds, restartable runs, incremental upserts and per-table jobs."""
