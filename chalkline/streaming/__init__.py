"""Streaming queries that update tables from export files, change events and room requests.

No query uses a watermark, because files can arrive a year late and must still be processed. Each
stores its tables and checkpoint under one `output` directory and resumes from there on restart.
"""
