"""Data quality checks for invalid inputs and for records that the reports drop or miscount."""
