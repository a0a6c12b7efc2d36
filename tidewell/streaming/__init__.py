"""Structured Streaming jobs that update tables incrementally.

Late readings are never dropped unless a job is configured with a horizon. Regardless of arrival
order, batch sizes and restarts, a job produces the same result as a batch run over the same rows.
"""
