"""Tests for marginbook."""
