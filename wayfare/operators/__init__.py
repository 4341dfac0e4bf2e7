"""Table operators: aggregations, joins, windows and sequence analyses."""
