"""Jobs of (spark, base_dir): read the input tables and run one operator chain.

``base_dir`` is a folder holding one ``{table}.parquet`` per input table.
"""
