"""Read-only audits of in-flight rows, stored tables and the write log."""
