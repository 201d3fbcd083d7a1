"""DataFrame-to-DataFrame operators on graphs with typed edges."""
