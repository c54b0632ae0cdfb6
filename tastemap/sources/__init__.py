"""Readers and writers: the shop tables, export files and model folders."""
