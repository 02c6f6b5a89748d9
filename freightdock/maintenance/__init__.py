"""Maintenance jobs that repair stored tables, since imports never delete rows."""
