"""Jobs of the study: staging, the star schema, reports and quality checks."""
