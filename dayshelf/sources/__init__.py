"""Raw input readers for export files in landing folders, or the same data staged as Parquet tables."""
