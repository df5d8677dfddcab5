"""General-purpose distributed operators that Spark lacks, designed to handle key skew."""
