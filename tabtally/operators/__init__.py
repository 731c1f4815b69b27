"""DataFrame operators: column picking, summaries, rankings, joins, profiles, sketches."""
