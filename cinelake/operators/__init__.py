"""DataFrame operators: cleaning, merging, joins, marts, checks, histories, sketches."""
