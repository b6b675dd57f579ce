"""Models of the warehouse and the reports built on them."""
