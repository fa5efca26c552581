"""Array kernels that Spark tasks run on one size-limited slice of rows at a time."""
