"""Readers for landed inputs, and the stored tables, exports and reports that jobs write."""
