"""Readers and writers for external systems. Paths may be any Hadoop file system URI."""
