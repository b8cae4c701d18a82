"""Readers for CSV, Excel, LIBSVM and JSON records, from paths or from a table of uploaded files."""
