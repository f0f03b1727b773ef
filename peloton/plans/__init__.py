"""Classifications, reports and jobs composed from the operators."""
