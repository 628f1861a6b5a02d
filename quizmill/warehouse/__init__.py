"""Batch jobs that load, repair and inspect the warehouse tables."""
