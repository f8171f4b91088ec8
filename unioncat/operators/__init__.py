"""DataFrame operators: matching, record store, catalogue, exchange, reports."""
