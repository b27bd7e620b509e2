"""Graph analytics jobs on the co-authorship and co-borrowing networks."""
