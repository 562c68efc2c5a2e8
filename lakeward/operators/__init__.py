"""DataFrame -> DataFrame operators, grouped by governance area."""
