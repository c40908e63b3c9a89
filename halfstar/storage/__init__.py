"""Shared storage utilities: scratch tables, versioned outputs and keyed tables with upsert support."""
