"""Cluster runtime utilities: shared temporary storage, size estimates and concurrent actions."""
