"""Sources and sinks: declared raw schemas, loaders and stored tables."""
