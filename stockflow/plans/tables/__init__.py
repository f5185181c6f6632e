"""Jobs that create, validate and expose the stored tables."""
