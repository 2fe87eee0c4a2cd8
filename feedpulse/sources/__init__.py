"""Readers for the event tables and writers for the activity cube."""
