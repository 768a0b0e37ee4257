"""Column expressions using Spark built-ins. Invalid input yields null instead of an error."""
