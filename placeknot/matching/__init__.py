"""Entity linking as DataFrame transformations: candidate search, scoring, ranking, grading and link auditing."""
