"""The analyses.  Each public function takes ``(spark, source)`` where source
is a dataset folder holding ``<table>.parquet`` files (or a ``Tables``), and
returns a DataFrame; nothing is collected to the driver."""
