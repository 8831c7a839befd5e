"""Batch jobs: backfills, archives and incremental loads between stored tables."""
