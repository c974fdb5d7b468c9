"""Jobs over a folder of staged tables, and one function per named query."""
