"""Warehouse-wide load (stock on hand) and workload over time."""
