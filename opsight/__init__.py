"""opsight: business analytics jobs on Spark.

Contact-centre, credit, people, sales and waste-register measures, table
maintenance and ingestion, statistics, machine learning, per-series
forecasting, text analytics and hand-off graph analysis, all written as
DataFrame jobs that Spark plans and distributes.
"""

__version__ = "0.1.0"
