"""Readers and writers for the directories and tables shared between jobs."""
