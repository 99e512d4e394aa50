"""Vector store operators: index definitions, bulk writes, document clustering, search and prompts."""
