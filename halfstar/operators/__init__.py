"""General-purpose DataFrame operators that give exact results and balanced partitions on large, skewed input."""
