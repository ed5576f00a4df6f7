"""Column expressions for invoices, sales lines and payloads."""
