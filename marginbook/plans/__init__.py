"""Batch jobs that publish tables to a `TableStore`."""
