"""Survey-agnostic DataFrame operators, parameterised by columns and constants."""
