"""Tests for the dayshelf library."""
