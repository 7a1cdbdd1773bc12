"""Runnable jobs. Each takes paths, writes its output, and returns it as read back from storage."""
