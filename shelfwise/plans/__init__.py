"""Runnable jobs: each takes a session and the raw tables' location."""
