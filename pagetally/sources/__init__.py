"""Readers: manifests, WET records, the index store and count sheets."""
