"""quaylake: port statistics (vessel berthings and cargo movements) from yearly
archives to typed fact tables, expressed as Spark DataFrame and SQL jobs."""

__version__ = "0.1.0"
