"""Readers for input tables and files, and the stored tables maintained by jobs."""
