"""Readers and writers: declared-schema table scans, delimited text, JDBC, JSON lookups,
stored service answers, workbooks, web pages and the table sinks."""
