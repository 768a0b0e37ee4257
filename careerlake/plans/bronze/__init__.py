"""Jobs that load, update and audit the bronze layer."""
