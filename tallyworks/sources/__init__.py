"""Readers for raw ledgers, and readers and writers for saved tables and reports."""
