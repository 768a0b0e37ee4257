"""Jobs that parse saved HTML pages."""
