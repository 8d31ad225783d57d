"""Jobs: each reads the raw tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that write tables put them under
:func:`fieldflow.session.output_root`.
"""
