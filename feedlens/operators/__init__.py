"""Table operators: parsing, lookups, counts, rankings, audits, users, graphs and sketches."""
