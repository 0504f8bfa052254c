"""Readers and writers for the crash tables: parquet folders and CSV extracts."""

from crashlens.sources.csv import read_crash_csv, read_csv_folder, write_csv_folder
from crashlens.sources.parquet import load_tables, read_table

__all__ = ["load_tables", "read_table", "read_crash_csv", "read_csv_folder", "write_csv_folder"]
