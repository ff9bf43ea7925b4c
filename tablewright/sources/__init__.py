"""Where rows come from: the record generator and readers of input tables and text files."""
