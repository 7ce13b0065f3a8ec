"""Gas market records: nominations, allocations and balances, all of which are revised over time."""
