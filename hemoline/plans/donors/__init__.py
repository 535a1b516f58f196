"""Donor retention analyses based on the visit log."""
