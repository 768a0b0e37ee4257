"""Jobs that analyze per-season stats."""
