"""Donation trend analyses based on the daily counts reported by hospitals."""
