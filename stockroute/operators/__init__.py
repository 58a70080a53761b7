"""DataFrame operators that Spark does not provide, and skew-tolerant alternatives to those it does."""
