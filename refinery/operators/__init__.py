"""Generic DataFrame transformations, independent of the chapter schema and table storage."""
