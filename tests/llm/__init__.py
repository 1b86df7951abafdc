"""Tests for the corpus operators. All inline texts and vectors are synthetic."""
