"""Generic DataFrame operators, parameterized by column name and free of credit domain logic."""
