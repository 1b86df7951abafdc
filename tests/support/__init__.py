"""Test helpers: comparisons, file builders and pure-Python reference readers."""
