"""DataFrame -> DataFrame operators: filters, cleaning, aggregates, ordering, joins, models."""
