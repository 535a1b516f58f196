"""Basic queries that each apply one building block of the reports to full tables."""
