"""Readers and writers: stored tables, archives, CSV, workbooks, documents and exports."""
