"""Generic DataFrame operators, independent of the sales, payments and users domains."""
