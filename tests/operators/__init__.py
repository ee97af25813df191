"""Unit tests for column expressions and operators, using inline test data."""
