"""Models of titles and links. State that scales with words or pages is stored in DataFrames."""
