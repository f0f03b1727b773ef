"""Readers and writers: workbooks, roster files, stored tables and report outputs."""
