"""DataFrame-to-DataFrame operators: flattening, clock, history, ordering, standings."""
