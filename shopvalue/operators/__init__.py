"""DataFrame-to-DataFrame operators: one module per family of output tables."""
