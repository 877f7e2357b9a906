"""DataFrame operators of the migration, each a function over DataFrames."""
