"""Readers and writers: standard tables, raw text logs, sample files, exports, transfers."""
