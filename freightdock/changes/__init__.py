"""Change data capture: the log of each run's changes, and exports for downstream consumers."""
