"""Incremental versions of the crop reports over arriving record files."""
