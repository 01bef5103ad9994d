"""Generic DataFrame operators, parameterised by column name, with no racing-specific logic."""
