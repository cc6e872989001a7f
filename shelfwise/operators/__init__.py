"""Table operators: sinks, catalog, statistics, manifests and maintenance."""
