"""Reload history: the latest readings, their versions, and the impact of revisions on reported metrics."""
