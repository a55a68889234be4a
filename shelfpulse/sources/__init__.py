"""Readers and writers: tables, export files, workbooks, CSV output and stored state."""
