"""Analysis of the halo effect of social ad spend on marketplace revenue, and budget planning."""
