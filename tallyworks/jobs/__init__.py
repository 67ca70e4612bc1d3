"""Batch jobs. Each reads raw ledgers or saved tables and writes its own outputs."""
