"""Column expressions: labels, clock times, calendar fields, routes and bands."""
