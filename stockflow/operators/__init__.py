"""Domain-independent operators that stay parallel under key skew."""
