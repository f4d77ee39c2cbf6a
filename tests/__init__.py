"""Tests for priceloom."""
