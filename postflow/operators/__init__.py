"""DataFrame operators: normalisers, merges, nesting, gazetteer, quality and analyses."""
