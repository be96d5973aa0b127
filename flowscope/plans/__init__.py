"""Ready-made jobs. Each public function takes ``(spark, data_dir)`` - the folder
holding the Parquet tables - plus optional output locations, writes the job's
side outputs, and returns its main result as a lazy DataFrame."""
