"""Jobs wired to a table folder: each takes (spark, data_dir, **parameters)."""
