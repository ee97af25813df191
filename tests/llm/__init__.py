"""Tests for the corpus operators. All test texts, chats, labels and vectors are synthetic."""
