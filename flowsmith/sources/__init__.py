"""Readers and writers: flow captures, feeds, the day catalog and the day store."""
