"""Stored tables that grow run by run and resume after a stop."""
