"""Tests for paginated fetching and table I/O."""
