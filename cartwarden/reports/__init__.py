"""Reports on data quality, trends, fraud patterns, segments, KPIs, financial impact and model performance."""
