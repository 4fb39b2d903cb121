"""Declared-schema readers and writers for tables, snapshots and published lists."""
