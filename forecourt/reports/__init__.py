"""Sales, workshop and customer reports built on the cleaned tables."""
