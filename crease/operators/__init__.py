"""DataFrame -> DataFrame transformations over match and delivery data."""
