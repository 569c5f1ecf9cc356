"""Storage layer: partitioned file stores, databases, merges and scratch space."""
