"""Readers and writers for input tables, file directories, store layers and scratch storage."""
