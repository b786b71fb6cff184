"""Models trained on sales and payments data using Spark aggregations and MLlib."""
