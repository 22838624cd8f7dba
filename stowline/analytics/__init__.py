"""Batch analytical queries over an inventory's disks, files and file types."""
