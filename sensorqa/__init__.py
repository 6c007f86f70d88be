"""sensorqa: a Spark-native data-quality engine for soil-probe telemetry.

Raw readings are kept exactly as loaded.  A clean layer adds, beside them,
a cleaned moisture value, a battery dropout flag and a frozen-sensor flag,
and reports count and explain the hits.  Everything is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

from sensorqa.schema import CLEAN_COLUMNS, CLEAN_VIEW_NAME, DEFAULT_RULES, RAW_COLUMNS, RAW_SCHEMA, Rules

__all__ = ["CLEAN_COLUMNS", "CLEAN_VIEW_NAME", "DEFAULT_RULES", "RAW_COLUMNS", "RAW_SCHEMA", "Rules"]
