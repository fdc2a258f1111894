"""Tests for the dueboard library."""
