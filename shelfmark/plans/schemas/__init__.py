"""Jobs for declared and inferred schemas."""
