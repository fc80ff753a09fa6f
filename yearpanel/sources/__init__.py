"""Readers and writers: CSV and JSON uploads (files, landed lines, landed documents), result sinks and the stored panel table."""
