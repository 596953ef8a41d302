"""Readers and writers for the market-risk tables, with declared schemas."""
