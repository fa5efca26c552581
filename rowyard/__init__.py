"""Stream fan-out, multi-table row routing and table maintenance on Spark."""
