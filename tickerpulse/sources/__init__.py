"""Readers and writers: landed feeds and CSV rows, prices, exports and reports."""
