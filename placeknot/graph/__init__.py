"""Knowledge graph tables, class hierarchy, search rules and flattened entity profiles."""
