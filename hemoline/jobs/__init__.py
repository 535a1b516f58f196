"""Batch jobs that ingest deliveries and maintain the stored tables."""
