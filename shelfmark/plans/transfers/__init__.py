"""Jobs that download, upload, publish and synchronise data."""
