"""Storage layout and safe overwrites for the lake's tables."""
