"""Readers and writers: raw tables, the outcome log, the rulebook, run logs and marts."""
