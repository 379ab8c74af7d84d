"""Jobs: each reads the tables of a folder, writes the layers it owns and returns
its result read back from storage. Every job takes ``(spark, tables_dir)`` plus
keyword parameters with documented defaults."""
