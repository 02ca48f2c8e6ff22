"""Column transforms shared by the loaders and the reports."""
