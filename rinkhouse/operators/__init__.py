"""General-purpose DataFrame operators with no hockey-specific logic."""
