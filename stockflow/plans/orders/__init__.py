"""Order processing: validation, pricing, booking and review."""
