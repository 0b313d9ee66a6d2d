"""Multi-table builds: the layered table build and one job per output table."""
