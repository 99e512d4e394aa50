"""Jobs that process the change event stream."""
