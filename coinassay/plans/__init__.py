"""Data lake pipelines: the bronze (raw), silver (cleaned) and gold (published) layers, and the daily run."""
