"""Jobs that serve, export and prune stored tables."""
