"""Generic DataFrame operators, independent of the governance domain."""
