"""DataFrame-to-DataFrame operators. They read no input files and write no output tables."""
