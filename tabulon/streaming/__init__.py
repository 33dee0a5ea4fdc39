"""Structured Streaming jobs over Parquet file streams, restartable from checkpoints."""
