"""DataFrame -> DataFrame operators: parsing, windows, ordering, ranking,
joins, stateful logic in batch form, and search."""
