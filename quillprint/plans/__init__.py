"""Jobs that compose operators and sources, with validation, reporting and persisted results."""
