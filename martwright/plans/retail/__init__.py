"""Load validation and relational queries for retail customers, orders and line items."""
