"""DataFrame-to-DataFrame operators for cleaning, profiling, encoding and evaluation."""
