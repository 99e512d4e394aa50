"""Jobs that load and search the vector store."""
