"""Readers for tables and raw input files.

Input files are represented as a *file table* with the columns ``path``, ``modified_at`` and
``content``, whether they are read from a directory or stored in Parquet.
"""
