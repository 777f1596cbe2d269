"""Shared storage: scratch space, lineage truncation, output publishing and tables that persist across restarts."""
