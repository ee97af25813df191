"""Tests for the refinery library."""
