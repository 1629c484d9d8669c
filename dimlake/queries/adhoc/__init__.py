"""Ad hoc analytical queries that mostly use Spark's built-in relational operators."""
