"""Runnable jobs: each function takes a session and the folder of landed tables.

These are the entry points a scheduler calls; they read the tables, chain the
operators and, for jobs with sinks, write and read back their output.
"""
