"""Cross-border trade: capacity auctions, congestion rent and physical power flows."""
