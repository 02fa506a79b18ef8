"""Class schedule and room allocation analytics on PySpark."""
