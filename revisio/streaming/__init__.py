"""Incremental and streaming versions of the jobs that keep state between runs."""
