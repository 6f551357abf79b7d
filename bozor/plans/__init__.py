"""Composed jobs: silver tables, staging views, reports and the full refresh."""
