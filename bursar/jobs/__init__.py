"""Batch jobs. Each reads from `Books`, writes to an output directory, and is safe to rerun after an interruption."""
