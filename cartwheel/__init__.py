"""cartwheel: retail order analytics on Apache Spark.

Reports, table maintenance, generators, operational reports and streaming
jobs for an online shop's order database, written with the DataFrame API and
Spark SQL so that they run unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
