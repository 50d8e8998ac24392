"""cellwatch: radio-network trouble-ticket and cell-KPI analytics on Apache Spark.

The package turns raw trouble tickets, the antenna sector inventory and hourly
cell KPIs into the tables a network performance engineer works with: located and
classified tickets, daily trends, per-province counts, KPI histories, map layers
and antenna coverage polygons.  Every operator is a lazy ``DataFrame`` or
``Column`` transformation, so Catalyst plans the whole job and the work runs on
the executors.
"""

__version__ = "0.1.0"
