"""Structured Streaming jobs over order lines arriving as files: typed
ingest with a quarantine, de-duplication of re-sent lines, and a running
monthly revenue table. All restart from their checkpoints without loss or
repeats."""
