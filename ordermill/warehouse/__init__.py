"""Warehouse layer: table readers, derived facts, and jobs that load or merge exports."""
