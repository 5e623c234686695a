"""Batch jobs (extract, merge, summarize and load) and the pipelines that chain them."""
