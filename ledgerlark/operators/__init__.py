"""DataFrame -> DataFrame operators: conforming, quality reports, filters, ranking and windows."""
