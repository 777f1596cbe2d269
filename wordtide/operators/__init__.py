"""Generic DataFrame operators that are independent of the post schema and take column names as parameters."""
