"""Performance and lineage reports for creatives, ads and campaigns."""
