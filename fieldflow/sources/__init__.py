"""Readers and writers: raw feeds, lookup sheet, workbooks, CSV exports."""
