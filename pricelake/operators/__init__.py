"""DataFrame -> DataFrame transformations of the bronze, silver and gold layers."""
