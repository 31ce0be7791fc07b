"""Operators that turn a raw document collection into training data."""
