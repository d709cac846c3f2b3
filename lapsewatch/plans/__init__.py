"""End-to-end batch jobs that take paths and settings and write tables and reports."""
