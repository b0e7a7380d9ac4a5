"""Readers for data sources outside the lake. Every read uses an explicit schema."""
