"""Source readers for Parquet tables, workbooks, CSV extracts and relational databases."""
