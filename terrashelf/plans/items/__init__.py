"""Dataset metadata, queue messages and the STAC items built from them."""
