"""The goods catalogue and its price history."""
