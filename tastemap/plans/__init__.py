"""Jobs of (spark, folder) that chain the operators end to end."""
