"""strata: a Spark-native brewery-directory lakehouse.

It turns paged JSON feed responses into versioned raw snapshots (bronze),
validated curated tables partitioned by location (silver), per-location type
counts (gold) and reports, plus the audit, history, quality and streaming jobs
a data team runs around those layers.  Every job is a Spark DataFrame plan:
the heavy work runs on executors, the driver sees counts and folder listings.
"""

__all__ = ["schema"]
