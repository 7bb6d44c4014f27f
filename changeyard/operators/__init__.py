"""DataFrame -> DataFrame transformations of the warehouse."""
