"""Data quality audits of the inputs, and analysis of how the report's rules affect them."""
