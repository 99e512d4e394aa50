"""Jobs for file name validation, checksums and change detection."""
