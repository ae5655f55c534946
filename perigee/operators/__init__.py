"""DataFrame-to-DataFrame operators of the NEO jobs."""
