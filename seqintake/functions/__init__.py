"""Column-level helpers shared by the operators: cells, identifiers, sequences."""
