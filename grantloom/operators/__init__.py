"""DataFrame operators: link joins, annotation, entities, graph assembly and queries, search."""
