"""Where data comes from and goes to: the service, files, the warehouse and databases."""
