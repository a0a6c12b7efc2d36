"""Reusable DataFrame transformations for jobs and analyses.

Most operate on *points*: rows with the key columns that identify a series, a non-null ``time``
and a finite ``value``.
"""
