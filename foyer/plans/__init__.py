"""Jobs that run the operators against a warehouse to load files and to build and refresh tables."""
