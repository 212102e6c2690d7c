"""rewardflow: rewards and enrichment jobs expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   - reading the input tables with declared schemas, CSV and JSON feeds, sinks.
* ``functions`` - column expressions (money rounding, geohash cells, JSON replies, names, ids).
* ``operators`` - reusable relational building blocks (latest row per key, validity joins,
  versioned upserts, checked broadcasts).
* ``plans``     - the business jobs: cashback, referrals, grade rewards, geo enrichment.
* ``streaming`` - Structured Streaming twins of the incremental jobs.
"""

__version__ = "0.1.0"
