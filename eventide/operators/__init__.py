"""DataFrame-to-DataFrame operators; each works on batch tables, many also on streams."""
