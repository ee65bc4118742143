"""Generic DataFrame operators that Spark lacks or that need skew handling. None depends on a specific table."""
