"""Structured Streaming jobs: incremental ingestion, a monthly demand table
maintained from arriving order lines, live log monitors and request scoring.
All run from file sources with a checkpoint, so a restart resumes exactly
where the previous run stopped."""
