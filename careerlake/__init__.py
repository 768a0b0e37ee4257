"""Spark jobs that turn crawled basketball pages into typed, validated and ranked tables."""

__version__ = "0.1.0"
