"""Column expressions for text, money, dates and contact details, implemented without Python UDFs."""
