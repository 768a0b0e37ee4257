"""Jobs that read the crawl log."""
