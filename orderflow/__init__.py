"""Order intake, import tracing and sales reporting for a food distributor, on Apache Spark."""
