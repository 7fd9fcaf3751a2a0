"""switchyard: telemetry analytics for electrical distribution equipment on Apache Spark.

The package validates and enriches device messages, raises threshold alarms, keeps live
state (latest readings, health scores, run and fault ledgers) and builds the periodic health,
alarm, load, energy and utilisation reports for MV switchgear, transformers and LV cabinets.
It also carries the shop-side jobs of the same deployment: table replication into wide-column
cells, change capture, click-stream purchase paths and a few general dataflow jobs.

Every job is a function from DataFrames to a DataFrame, so one definition serves batch runs,
tests and the streaming pipelines in :mod:`switchyard.streaming`.
"""

__all__ = ["session"]
