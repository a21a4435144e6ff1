"""Table-to-table jobs of product intake, file landing and asset sync."""
