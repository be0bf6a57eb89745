"""Readers and writers: raw tables, workbook cells and versioned outputs."""
