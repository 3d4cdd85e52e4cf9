"""Restartable workflows that read and overwrite the tables in a store."""
