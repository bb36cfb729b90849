"""Readers for CSV files and ZIP archives stored in folders or in tables of file contents."""
