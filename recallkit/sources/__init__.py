"""Readers: stored tables, JSON layouts, CSV exports, file manifests and the paged service."""
