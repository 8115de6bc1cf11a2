"""Schema-validated input readers, and writers for exports, logs and stored tables."""
