"""Tests for the corpus operators, using reference implementations, exact round trips and held-out labels."""
