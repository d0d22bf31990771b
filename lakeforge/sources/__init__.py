"""Readers for landing data: delimited text (plain, gzip, bzip2), archives, and schema inference."""
