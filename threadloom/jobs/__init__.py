"""Batch jobs that combine operators with table persistence, restart support and reporting."""
