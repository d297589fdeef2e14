"""Storage for output tables and checkpoints."""
