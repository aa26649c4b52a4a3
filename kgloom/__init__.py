"""kgloom: knowledge-graph analytics for music and fine-art catalogs on Spark.

The library turns raw band and artwork extracts into catalogs and triple
tables, and answers search, cohort comparison, recommendation, statistics and
relationship-graph questions over them.  Every operator is a plain function
from DataFrames to a DataFrame; only the sinks in ``kgloom.sources`` and the
jobs in ``kgloom.plans`` and ``kgloom.streaming`` write anything.
"""

__all__ = ["session"]
