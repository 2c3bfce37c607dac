"""Reports, analyses and checks as DataFrame transformations. None of them modifies a stored table."""
