"""Reports on collections, loans, holds, patrons and data quality."""
