"""Readers and writers: the stored tables and the model and prediction text files."""
