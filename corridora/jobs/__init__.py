"""Batch jobs: each takes DataFrames and a warehouse, writes its outputs and is safe to rerun."""
