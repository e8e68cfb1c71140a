"""Readers, validators and writers for the tables the jobs exchange."""
