"""Reusable query patterns that keep work distributed across the cluster when keys are skewed."""
