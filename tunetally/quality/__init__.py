"""Data quality audits for file deliveries, the song and user tables, and the published KPIs."""
