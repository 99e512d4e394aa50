"""Jobs that build and traverse lineage graphs."""
