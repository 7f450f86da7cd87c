"""Models trained on stored events using Spark aggregations and MLlib."""
