"""Sources: catalog tables, folder trees, distribution file formats, feeds and API requests."""
