"""Tests for the bookfeed library."""
