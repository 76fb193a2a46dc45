"""End-to-end jobs. Each public function takes (spark, export_dir) and
returns a DataFrame; export_dir holds one Parquet table per export."""
