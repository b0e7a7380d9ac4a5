"""Market analytics over the full record history."""
