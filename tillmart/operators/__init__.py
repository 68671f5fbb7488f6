"""Generic DataFrame operators with no business logic: deduplication, joins, reshaping and counting."""
