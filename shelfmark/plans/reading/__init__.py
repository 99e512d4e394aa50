"""Jobs that read datasets from tables or distribution files."""
