"""Data quality audits of supplier deliveries and of the results of cleaning and deduplication."""
