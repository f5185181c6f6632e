"""Per-item inventory: the stock ledger, stock level history, costing and replenishment."""
