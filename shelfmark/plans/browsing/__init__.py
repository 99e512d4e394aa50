"""Jobs that search and summarise the listings."""
