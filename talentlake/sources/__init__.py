"""Readers and writers: raw feeds, bronze landing, file and database ingest."""
