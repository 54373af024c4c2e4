"""Runnable jobs and full-refresh pipelines."""
