"""Models fitted to a run to validate or summarise it."""
