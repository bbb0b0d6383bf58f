"""Readers that parse raw inputs into typed tables, and the output tables that jobs write."""
