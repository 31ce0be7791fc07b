"""DataFrame-to-DataFrame building blocks of the accident warehouse."""
