"""DataFrame operators: cleaning, queries, analytics, extraction, ids and run state."""
