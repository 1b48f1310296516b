"""Incremental loading: payer files that keep arriving in a landing folder
are appended to staging once each, with Structured Streaming's file source
and a checkpoint recording which files were taken."""

from claimstar.streaming.ingest import stage_new_files

__all__ = ["stage_new_files"]
