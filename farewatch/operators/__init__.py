"""Reusable DataFrame transformations shared by the jobs and reports."""
