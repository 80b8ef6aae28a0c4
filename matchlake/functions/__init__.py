"""Column expressions shared by the jobs: value decoding, labels, JSON helpers."""
