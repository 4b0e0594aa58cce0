"""glowpairs: turn product reviews and a product catalog into instruction-tuning datasets.

Every step is a `DataFrame -> DataFrame` function over Spark; `plans.build` chains them
into the whole build, `streaming` keeps clean reviews and profiles current as reviews
arrive, and `plans.tables` exposes each step as a job over a folder of Parquet tables.
"""

__version__ = "0.1.0"
