"""DataFrame operators: dimension joins, aggregations, validation and key checks."""
