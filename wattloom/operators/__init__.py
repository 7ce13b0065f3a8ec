"""General-purpose DataFrame transforms. None of them requires all rows for a key to be processed in a single task."""
