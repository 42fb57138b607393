"""DataFrame-to-DataFrame operators: windows, aggregates, joins, scaling, splits, metrics, forecasters."""
