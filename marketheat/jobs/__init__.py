"""Batch jobs: each reads inputs or stored results and writes result tables."""
