"""Jobs and queries that compose the operators over a delivery or a warehouse."""
