"""Sales analytics: demand, revenue, buyer behavior and product affinity."""
