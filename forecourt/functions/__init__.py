"""Column expressions: cleansing rules, type conversion and report grades."""
