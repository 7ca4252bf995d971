"""School data models, defined as lazy DataFrames. Jobs decide what to persist and when."""
