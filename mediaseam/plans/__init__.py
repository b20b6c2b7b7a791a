"""Plans: the catalog build, the reports, and the jobs over an input folder."""
