"""Table maintenance jobs. A scheduler can safely retry any of them after a failure."""
