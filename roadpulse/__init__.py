"""roadpulse: road-incident analytics on Spark.

Reads landed incident reports (Parquet tables or raw CSV files), cleans and
deduplicates them, derives calendar and clearance-time features, computes
hotspot, severity, weather and clearance reports, publishes dashboard- and
training-ready datasets, keeps them current as files arrive with Structured
Streaming, and trains and evaluates a severity classifier with MLlib.

Every operator is a DataFrame -> DataFrame function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
