"""Jobs for series members, date expressions and the change feed."""
