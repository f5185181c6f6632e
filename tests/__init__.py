"""Tests for the stockflow library."""
