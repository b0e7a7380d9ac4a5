"""Models trained on historical records. Training is distributed; the saved artifacts are small."""
