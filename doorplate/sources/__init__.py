"""Readers and writers for address data file formats."""
