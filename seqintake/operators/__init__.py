"""DataFrame operators: validation rules, identities, read filtering, results."""
