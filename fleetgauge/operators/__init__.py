"""DataFrame operators: transformations that take typed rows and return a Spark query plan."""
