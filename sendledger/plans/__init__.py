"""Batch jobs that combine the operators and write to a store. Each is safe to retry."""
