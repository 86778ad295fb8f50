"""DataFrame-to-DataFrame operators: normalisation, gap fill, joins, aggregates."""
