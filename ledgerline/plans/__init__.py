"""Runnable jobs: loads, table maintenance and reports over a folder of base tables."""
