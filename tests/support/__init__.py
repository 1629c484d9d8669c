"""Shared test helpers and handwritten test data."""
