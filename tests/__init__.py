"""Tests for the tillmart library."""
