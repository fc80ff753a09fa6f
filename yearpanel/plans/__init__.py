"""Whole jobs over a folder of landed tables: report runs, ingest and the ready-made query functions."""
