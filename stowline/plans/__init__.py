"""Capacity planning: where to place copies and which disks to read. Plans never modify tables."""
