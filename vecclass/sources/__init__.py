"""Readers of point tables and labelled text, numbering of rows, and sinks."""
