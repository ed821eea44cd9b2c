"""Readers and writers: the record topic, the lookup tables and the result stores."""
