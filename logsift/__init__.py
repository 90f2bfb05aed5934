"""logsift: log analytics on Apache Spark.

Lands log streams as gzip text under their arrival date, masks variable values,
mines message templates, counts and ranks them, and enriches them through a
pluggable language-model client.  Every step is a DataFrame transformation or a
Structured Streaming query; see README.md for the map of modules.
"""

from logsift.config import MaskRule, MiningConfig, DEFAULT_MASK_RULES

__all__ = ["MaskRule", "MiningConfig", "DEFAULT_MASK_RULES"]
