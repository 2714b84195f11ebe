"""Domain-independent Spark utilities: session setup, storage, joins and ranking."""
