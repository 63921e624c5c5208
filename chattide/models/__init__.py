"""Models trained on the stored tables. Output is deterministic for a given input."""
