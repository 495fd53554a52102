"""Sources and sinks: stored tables, CSV uploads, split folders, metric stores, topics."""
