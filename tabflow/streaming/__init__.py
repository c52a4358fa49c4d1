"""Structured Streaming building blocks: restartable queries and incrementally updated materialized results."""
