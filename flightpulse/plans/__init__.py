"""Predefined pipelines that run on a directory of exported tables.

Every public function in these modules takes a SparkSession and the data directory and returns a
DataFrame. Jobs that write use a new warehouse in the cluster's shared directory; the export is
never modified.
"""
