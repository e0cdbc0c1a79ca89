"""``DataFrame -> DataFrame`` operators: relational, joins, aggregates, windows."""
