"""DataFrame operators: maps, routing, keyed aggregation, joins, event-time windows, metrics, user code."""
