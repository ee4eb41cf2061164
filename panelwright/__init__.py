"""panelwright: clean, link, featurize and audit entity-by-period panel data on Spark.

The library turns raw yearly stat lines and play-by-play events into one row per
player per season, adds next-season targets and lagged history features, and audits
every stage. Every operator is a ``DataFrame -> DataFrame`` function built from
native Spark expressions, configured by the frozen specs in :mod:`panelwright.config`.
The quarterback settings are the bundled preset.
"""

__version__ = "0.1.0"
