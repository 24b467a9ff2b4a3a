"""fundlens: mutual-fund portfolio analytics on Apache Spark.

The library turns monthly fund disclosures (nested Extended-JSON exports or
their flat CSV/Parquet holdings export) into portfolio features: weights,
Herfindahl-Hirschman concentration, stock positions netted against futures
and options, market-cap classes and betas against an index.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own column expressions, so Catalyst can push filters and prune columns and
whole-stage code generation runs the arithmetic. ``fundlens.plans.jobs``
composes the operators into ready-to-run jobs that read the input tables
from a folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
