"""Loading tables and files, and writing reports."""
