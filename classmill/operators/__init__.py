"""DataFrame operators for cleaning, encoding, splitting, profiling and computing metrics."""
