"""Readers and writers: input tables, file formats, stored datasets and job state."""
