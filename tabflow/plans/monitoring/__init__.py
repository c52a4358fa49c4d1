"""Dashboard metrics for the scoring service, computed from its call log and scraped counters."""
