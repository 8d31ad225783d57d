"""fieldflow: field-service work-order analytics on Apache Spark.

Reads the commercial and emergency order feeds and the wide lookup sheet,
repairs visit timelines, adds crew workload and city failure counts, resolves
lookup IDs, unifies both feeds, derives model features, trains MLlib
boosted-tree models and writes a scored table.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
