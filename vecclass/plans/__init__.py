"""Fitted models, end-to-end jobs and table-level entry points."""
