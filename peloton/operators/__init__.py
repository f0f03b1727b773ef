"""DataFrame-to-DataFrame operators of the standings computation."""
