"""Additional analytics that use the same tables and business rules as the report."""
