"""Continuous maintenance of the clean event log and of the latest call outcomes."""
