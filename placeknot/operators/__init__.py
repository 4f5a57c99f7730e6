"""Generic DataFrame operators with no gazetteer-specific logic: joins, ranking, spatial search and graph algorithms."""
