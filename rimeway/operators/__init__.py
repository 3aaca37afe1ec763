"""Generic DataFrame operators, independent of the weather and transit domains."""
