"""Spark jobs for a goods warehouse: clients, orders, stock and load over time."""
