"""Column expressions. Arguments are column names or Spark SQL expressions, passed as strings."""
