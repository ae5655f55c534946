"""Sources and sinks: the NEO feed, request windows, the live feed source and the raw table."""
