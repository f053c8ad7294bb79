"""Build, read and validate the STAC catalog tree."""
