"""Readers and writers: stored tables, landing objects and files, vendor responses, pages."""
