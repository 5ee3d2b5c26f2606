"""podium: athlete results statistics on Apache Spark.

Raw athlete tables and result streams become grouped statistics: mean height
and weight per sport, medal, sex and country. The batch side refines landed
CSV files through a bronze, silver and gold Parquet lake; the streaming side
enriches JSON result messages with a static dimension and keeps running means
that it delivers to a topic and a table. Both share the DataFrame operators in
``podium.operators`` and the column functions in ``podium.functions``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
