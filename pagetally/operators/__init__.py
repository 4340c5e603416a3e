"""DataFrame-to-DataFrame operators: tagging, merging, ranking, counting."""
