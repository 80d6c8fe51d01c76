"""Readers and writers for landing directories, the table store, backups and export targets."""
