"""Predefined queries over a data folder: each takes (spark, data_dir) and returns a DataFrame.

`sources.tables` lists the input tables. The data folder is never modified: queries write only to
their own scratch folders. To persist results, call the job in `plans` or `streaming` with a path.
"""
