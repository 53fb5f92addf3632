"""civitas: Spark jobs for county homelessness estimates, school panels and broadband overlays.

The package is organised by role:

* ``functions``  -- column expressions (null-aware arithmetic, text cleaning, code tables,
  polygon geometry as higher-order array functions).
* ``operators``  -- reusable DataFrame operators (survey estimators, weighted medians,
  histograms, HTML table extraction, spatial grid join and overlay).
* ``sources``    -- readers with declared schemas and writers for the published outputs.
* ``plans``      -- the analyses composed from the operators, one function per result table.
* ``streaming``  -- incremental builds of the panels with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs of this package are shipped to executors by value, so the executors need no
# installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
