"""Models trained on titles and links. All state that scales with the data is kept in DataFrames."""
