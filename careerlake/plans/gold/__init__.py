"""End-to-end jobs that run through all layers and publish scores."""
