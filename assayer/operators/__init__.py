"""Table-level operators: version ranking, rules and refinement, profiling."""
