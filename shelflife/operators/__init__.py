"""The analyses and audits, each a lazy ``RetailTables -> DataFrame`` transformation."""
