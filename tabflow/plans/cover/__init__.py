"""Forest cover pipeline: ingest batches polled from feeds, clean them, train models and score requests."""
