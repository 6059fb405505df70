"""Batch jobs over the command logs, one function per job taking (spark, folder)."""
