"""I/O for input tables, CSV deliveries, outputs and shared scratch space."""
